"""Default study settings. Most jobs accept overrides as options."""

from datetime import date

# As-of date for computing driver ages. Fixed so that results are reproducible.
STUDY_DATE = date(2024, 5, 1)

# Deployment date for saved encodings and models, which are fitted only on rides before this date.
GO_LIVE_DATE = date(2024, 4, 1)

# Inclusive hour range for each day part, and the fallback label for all other times.
DAY_PART_HOURS = {"morning": (6, 12), "afternoon": (13, 18), "evening": (19, 23)}
OTHER_DAY_PART = "midnight"

# Ratings strictly above this threshold are classified as high.
HIGH_RATING_THRESHOLD = 4

# Number of most frequent terms to include in a vocabulary.
VOCABULARY_SIZE = 10

# Number of topics for review topic modeling.
N_TOPICS = 3

# Fraction of rides used for training, and the seed for the train/test split.
TRAIN_FRACTION = 0.8
SPLIT_SEED = 12345

# Tuning: the training fraction of the train/validation split, the cross-validation fold count, and the seed for both.
FIT_FRACTION = 0.75
N_FOLDS = 3
TUNING_SEED = 54321

# Search grid for the lasso regularization parameter, and the default used without tuning.
REG_PARAM_GRID = (0.0, 0.02, 0.04, 0.06, 0.08, 0.1)
DEFAULT_REG_PARAM = 0.02

# Default parameters for MLlib's RandomForestClassifier, and the search grid for maxDepth.
DEFAULT_FOREST_PARAMS = {
    "numTrees": 100,
    "maxDepth": 5,
    "impurity": "gini",
    "maxBins": 32,
    "seed": 54321,
}
DEPTH_GRID = (3, 5, 8)
