"""Listing constants: column lists, alias maps, allowed value sets, bounds and thresholds.

Operators take these as arguments; this module is the preset for rental listings.
"""

from __future__ import annotations

# Listing table columns in the order of the merged (17-column) schema.
MERGED_COLUMNS = [
    "id", "property_type", "room_type", "amenities", "accommodates", "bathrooms", "city",
    "host_identity_verified", "host_response_rate", "latitude", "longitude", "neighbourhood",
    "number_of_reviews", "review_scores_rating", "bedrooms", "beds", "price",
]

# The ten measure columns that validation coerces to double and profiles.
NUMERIC_COLUMNS = [
    "price", "accommodates", "bathrooms", "bedrooms", "beds", "number_of_reviews",
    "host_response_rate", "review_scores_rating", "latitude", "longitude",
]

# The eight measures checked for outliers and the eight that must have a numeric type.
OUTLIER_COLUMNS = [
    "price", "accommodates", "bathrooms", "bedrooms", "beds", "number_of_reviews",
    "host_response_rate", "review_scores_rating",
]
DTYPE_COLUMNS = [
    "price", "accommodates", "bathrooms", "bedrooms", "beds", "number_of_reviews",
    "latitude", "longitude",
]

# City aliases mapped by exact match to the six canonical city names.
CITY_ALIASES = {
    "NYC": "New York",
    "New York City": "New York",
    "New York, NY": "New York",
    "New York, NY, USA": "New York",
    "LA": "Los Angeles",
    "Los Angeles, CA": "Los Angeles",
    "Los Angeles, CA, USA": "Los Angeles",
    "SF": "San Francisco",
    "San Francisco, CA": "San Francisco",
    "San Francisco, CA, USA": "San Francisco",
    "DC": "Washington DC",
    "Washington": "Washington DC",
    "Washington, DC": "Washington DC",
    "Washington, DC, USA": "Washington DC",
    "Washington DC, USA": "Washington DC",
    "Chicago, IL": "Chicago",
    "Chicago, IL, USA": "Chicago",
    "Boston, MA": "Boston",
    "Boston, MA, USA": "Boston",
}

# Canonical room types.
ENTIRE_HOME = "Entire home/apt"
PRIVATE_ROOM = "Private room"
SHARED_ROOM = "Shared room"

# Tokens of the host verification flag; anything else (null included) reads as the default.
TRUE_TOKENS = ["t", "True", "1"]
FALSE_TOKENS = ["f", "False", "0"]
BOOLEAN_DEFAULT = True

# Allowed values for the membership checks.
VALID_SETS = {
    "room_type": ["Entire home/apt", "Private room", "Shared room"],
    "city": ["New York", "Los Angeles", "San Francisco", "Washington DC", "Chicago", "Boston"],
    "host_identity_verified": ["True", "False"],
    "property_type": [
        "Apartment", "House", "Condo", "Townhouse", "Loft", "Guesthouse", "Hotel",
        "Shared Room", "Unique Stay",
    ],
}

# Inclusive plausible bounds of the range checks (counts as integers, measures as decimals;
# check names print them as written here).
RANGE_BOUNDS = {
    "price": (10.0, 10000.0),
    "review_scores_rating": (0.0, 5.0),
    "accommodates": (1, 16),
    "bathrooms": (0.0, 10.0),
    "bedrooms": (0.0, 12.0),
    "beds": (0.0, 20.0),
    "number_of_reviews": (0, 10000),
    "host_response_rate": (0.0, 100.0),
    "latitude": (24.0, 50.0),
    "longitude": (-125.0, -66.0),
}

# Columns that must be complete, with their tolerated null percent.
REQUIRED_COLUMNS = [
    "property_type", "room_type", "amenities", "accommodates", "bathrooms", "city",
    "host_identity_verified", "host_response_rate", "latitude", "longitude", "neighbourhood",
    "number_of_reviews", "bedrooms", "beds", "price", "review_scores_rating",
]
MAX_NULL_PCT = {c: 0.0 for c in REQUIRED_COLUMNS}
MIN_ROWS = 70000

# Column pairs expected to correlate positively.
RELATIONSHIP_PAIRS = [
    ("bedrooms", "accommodates"),
    ("beds", "accommodates"),
    ("beds", "bedrooms"),
    ("price", "accommodates"),
    ("price", "bedrooms"),
    ("bathrooms", "bedrooms"),
]

# Price clip range and the columns capped at their IQR fences during cleaning.
PRICE_BOUNDS = (10.0, 10000.0)
CAP_COLUMNS = ["accommodates", "bathrooms", "bedrooms", "beds", "number_of_reviews"]
IMPUTE_MEDIAN_COLUMNS = ["accommodates", "bathrooms", "bedrooms", "beds"]

# Rating classes: lower bounds of Medium, High and Very High on the 0-5 scale.
RATING_THRESHOLDS = (3.0, 4.51, 4.91)
LOW, MEDIUM, HIGH, VERY_HIGH = "Low Rating", "Medium Rating", "High Rating", "Very High Rating"
RATING_CLASSES = [HIGH, MEDIUM, VERY_HIGH]
TIERS_WITH_LOW = [LOW, MEDIUM, HIGH, VERY_HIGH]
TIERS = {MEDIUM: 0, HIGH: 1, VERY_HIGH: 2}

# Columns removed on the way from featured to model-ready rows.
FEATURED_DROP = ["beds", "number_of_reviews"]
READY_DROP = [
    "review_scores_rating", "id", "amenities", "latitude", "longitude", "price",
    "price_relative_to_city", "price_per_guest", "host_identity_verified",
    "has_response_rate", "is_entire_home",
]

# Columns whose last digits depend on the order in which a standard deviation was summed.
GROUP_STATISTICS = ["price_relative_to_city", "price_relative_to_room_type"]

# Model inputs: four categoricals (one-hot, first level dropped) and ten standardised numerics.
MODEL_CATEGORICALS = ["property_type", "room_type", "city", "neighbourhood"]
MODEL_NUMERICS = [
    "accommodates", "bathrooms", "bedrooms", "host_response_rate", "amenity_count",
    "price_per_bed", "listing_density", "price_relative_to_room_type", "log_price",
    "log_number_of_reviews",
]
TARGET = "rating_category"
SEED = 42

# Base URL of the stored crawl pages.
SITE = "https://stays.example"
