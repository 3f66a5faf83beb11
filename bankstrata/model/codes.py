"""Reference values used by the bank's business rules."""

NOT_AVAILABLE = "N/A"

HOME_COUNTRY = "USA"
STAFF_EMAIL_DOMAIN = "example.com"
KNOWN_CURRENCIES = ("CAD", "USD", "GBP", "EUR")
GENDERS = {"M": "Male", "F": "Female"}

# Savings account types allow no overdraft; checking account types bear no interest.
SAVINGS_TYPES = ("Savings", "Business Savings", "Certificate of Deposit")
CHECKING_TYPES = ("Checking", "Business Checking")

# Transaction types that have a counterparty, and those posted automatically by the bank.
TRANSFER_TYPES = ("Transfer", "Wire Transfer")
BANK_POSTED_TYPES = ("Fee", "Interest")

# Loan statuses by lifecycle stage.
NOT_GRANTED_STATUSES = ("Pending", "Rejected")
GRANTED_STATUSES = ("Approved", "Disbursed", "In Arrears", "Defaulted", "Closed")
DISBURSED_STATUSES = ("Disbursed", "In Arrears", "Defaulted", "Closed")
OUTSTANDING_STATUSES = ("Disbursed", "In Arrears", "Defaulted")
REPAYING_STATUSES = ("Disbursed", "In Arrears")
DELINQUENT_STATUSES = ("In Arrears", "Defaulted")
NEVER_OVERDUE_STATUSES = ("Pending", "Rejected", "Approved", "Closed")

# Allowed ranges; rates are annual percentages.
MIN_CREDIT_SCORE = 300
MAX_CREDIT_SCORE = 850
MAX_ACCOUNT_RATE = 25
MAX_LOAN_RATE = 40
DAYS_TO_DEFAULT = 90
MIN_EMAIL_LENGTH = 6
PAYMENT_TOLERANCE = 1
