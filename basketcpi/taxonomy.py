"""Default category and price-series taxonomy.

The stored ``category_codes`` and ``series_buckets`` tables are the source of
truth; these defaults describe the same mapping and are used where a caller has
no table at hand (tests, documentation, parameters).
"""

from __future__ import annotations

# The five price buckets, in the order reports lay them out.
BUCKETS = ("Groceries", "Restaurants & Dining", "Gas & Transport", "Health & Fitness", "Other")

# Column names used for the five buckets in month-by-bucket matrices.
BUCKET_COLUMNS = {
    "Groceries": "groceries",
    "Restaurants & Dining": "restaurants_dining",
    "Gas & Transport": "gas_transport",
    "Health & Fitness": "health_fitness",
    "Other": "other",
}

# Bucket for purchases whose code or detail category is unknown; it is also the
# bucket priced by the all-items (headline) series.
DEFAULT_BUCKET = "Other"
HEADLINE_BUCKET = "Other"

# Raw merchant category code -> (detail category, bucket).
CATEGORY_CODES = {
    "grocery_net": ("Groceries", "Groceries"),
    "grocery_pos": ("Groceries", "Groceries"),
    "gas_transport": ("Gas & Transport", "Gas & Transport"),
    "food_dining": ("Restaurants & Dining", "Restaurants & Dining"),
    "entertainment": ("Entertainment", "Other"),
    "shopping_net": ("Shopping", "Other"),
    "shopping_pos": ("Shopping", "Other"),
    "health_fitness": ("Health & Fitness", "Health & Fitness"),
    "home": ("Home", "Other"),
    "kids_pets": ("Kids & Pets", "Other"),
    "personal_care": ("Personal Care", "Other"),
    "travel": ("Travel", "Gas & Transport"),
    "misc_net": ("Miscellaneous", "Other"),
    "misc_pos": ("Miscellaneous", "Other"),
}

# Official consumer price series -> bucket it prices.
SERIES_BUCKETS = {
    "CUUR0000SA0": "Other",
    "CUUR0000SAF11": "Groceries",
    "CUUR0000SEFV": "Restaurants & Dining",
    "CUUR0000SETB01": "Gas & Transport",
    "CUUR0000SAM": "Health & Fitness",
}

# Inclusive year range of price observations that are loaded; the first loaded
# month of each bucket becomes its price base.
PRICE_START_YEAR = 2018
PRICE_END_YEAR = 2030

# Dashboard rules for what-if shocks, in percent.
SHOCK_MIN_PCT = -50
SHOCK_MAX_PCT = 50
SHOCK_LADDER = (-50, -40, -30, -20, -10, 10, 20, 30, 40, 50)

# Forecast defaults.
FORECAST_STEPS = 12
MIN_POINTS = 6
MIN_FIT_POINTS = 18
SEASON = 12
Z_95 = 1.959964

# Preview length of the per-user transaction list.
PREVIEW_ROWS = 50
