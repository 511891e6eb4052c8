"""The sales funnel: card views, carts, orders and buyouts per product and day or month."""
