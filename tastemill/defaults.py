"""Recommendation settings that jobs use as default arguments."""

# Number of products in a per-user or per-product recommendation list.
LIST_SIZE = 20
# Number of latest ratings in a user's recent history.
HISTORY_SIZE = 21
# Two products are similar when their similarity is strictly above this.
SIMILARITY_THRESHOLD = 0.6
# A score strictly above this is a like; any other score is a dislike.
LIKE_THRESHOLD = 3.0

# Default matrix factorization hyperparameters.
MODEL_RANK = 3
MODEL_REG = 0.1
MODEL_ITERATIONS = 5
# Dimension of the factor vectors in the exported model that scoring jobs read.
STORED_MODEL_RANK = 50

# Hyperparameter search grid and the fraction of ratings used for training.
TUNING_RANKS = (2, 5, 10, 20, 50, 100)
TUNING_REGS = (2.0, 1.0, 0.5, 0.1, 0.01, 0.001)
TRAIN_FRACTION = 0.8

# Dimension of a hashed tag vector.
TAG_BUCKETS = 500

# Prefixes for a rating in the application log and for the user ID in a recent-list key.
RATING_MARKER = "PRODUCT_RATING_PREFIX:"
RECENT_KEY_PREFIX = "userId:"

# Processing-time trigger interval for streaming queries.
TRIGGER_INTERVAL = "2 seconds"

# Computed scores are compared at this precision so that floating-point error cannot reorder ties.
SCORE_DECIMALS = 9
SEED = 42
