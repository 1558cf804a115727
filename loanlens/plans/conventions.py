"""Feature lists and constants shared across jobs."""

TARGET = "default_time"

# Candidate features for default models and their quantile bin counts; None marks a binary flag.
CANDIDATE_BINS = {
    "ltv_time": 10,
    "interest_rate_time": 10,
    "fico_orig_time": 10,
    "hpi_time": 5,
    "gdp_time": 5,
    "uer_time": 5,
    "ltv_orig_time": 5,
    "retype_co_orig_time": None,
    "retype_pu_orig_time": None,
}
CANDIDATES = tuple(CANDIDATE_BINS)

# Features used by the compact default models.
CORE_FEATURES = ("fico_orig_time", "ltv_time", "interest_rate_time", "gdp_time")

# Fixed band edges for loan-to-value (LTV) and FICO score, and knots for the LTV splines.
LTV_EDGES = tuple(range(10, 141, 10))
FICO_EDGES = tuple(range(400, 801, 50))
LTV_KNOTS = (80, 120)

# Imputed for missing FICO scores: the score assumed to match the default rate of unscored loans.
FICO_FILL_VALUE = 627.524

PENALTY_WEIGHTS = (1, 10, 100, 1000)
SAMPLING_SEED = 12345
