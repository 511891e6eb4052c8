"""Product cards, VAT rates, product families and the manually maintained unit-economics sheet."""
