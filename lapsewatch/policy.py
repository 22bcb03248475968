"""Business rules shared by the jobs."""

from fractions import Fraction

# A customer has churned after more than this many days without a purchase.
CHURN_DAYS = 60

# Fill values for customers without purchases, customers without tickets, and missing text.
NO_PURCHASE_RECENCY = 9999
NEUTRAL_SATISFACTION = 3.0
UNKNOWN = "Unknown"

# The only ticket status that counts as unresolved.
UNRESOLVED_STATUS = "Pending"

# Ages are clipped to this range, and amounts to these quantiles.
AGE_RANGE = (16, 85)
AMOUNT_QUANTILES = (Fraction(1, 100), Fraction(99, 100))

# Default random seed for data splits, synthetic rows and random forests.
SEED = 42
