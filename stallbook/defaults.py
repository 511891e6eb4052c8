"""Business constants. The Russian literals are data values sent by the marketplace or used in spreadsheets."""

from datetime import date, datetime, time
from decimal import Decimal

# Default business date and refresh timestamp. Jobs never read the system clock.
AS_OF = date(2026, 1, 28)
REFRESHED_AT = datetime.combine(AS_OF, time.min)

# Document types of settlement lines.
SALE = "Продажа"
RETURN = "Возврат"

# Keywords that identify a deduction as a loan repayment.
LOAN_KEYWORDS = ("заём", "займ", "кредит")

# Non-cash payment methods for advertising.
NON_CASH_PAYMENTS = ("Бонусы", "Кэшбэк")

# Campaign statuses: 7 ended, 8 declined, 9 running, 11 paused.
ACTIVE_STATUSES = (9, 11)
REGISTERED_STATUSES = (7, 8, 9, 11)

# Profit model parameters.
TAX_PERCENT = Decimal(6)
FLAT_COMMISSION_PERCENT = Decimal(26)
RATE_CUTOVER = date(2026, 1, 1)

# Sentinel end date for an open-ended record version.
OPEN_END = date(2100, 12, 31)

# Placeholder for missing text in reports; for an account it means "not assigned".
MISSING_TEXT = "0"

# Matches the seller's product-family code inside a vendor code.
FAMILY_PATTERN = "wild[0-9]+"

# The product card characteristic that holds the VAT rate, and column headers for published sheets and reports.
VAT_CHARACTERISTIC = "Ставка НДС"
ARTICLE_HEADER = "Артикул"
VAT_HEADER = "НДС"
PAYABLE_HEADER = "Итого к оплате"
CREDIT_HEADER = "Кредит"
