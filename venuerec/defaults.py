"""Default product settings for jobs. Callers can override them."""

# Number of entries in a recommendation list.
TOP_K = 5

# Search radius for nearby queries (exclusive).
RADIUS_KM = 5.0

# Fallback latitude and longitude when the user provides no location.
POSITION = (36.1027496, -115.1686673)

# Maximum number of documents the capped nearby ranking considers before deduplicating by business.
MAX_TOP_DOCUMENTS = 150

# Micro-batch trigger interval, in seconds.
BATCH_SECONDS = 10

# Maximum bytes of stored input per micro-batch, regardless of backlog size.
BATCH_BYTES = 2 * 1024**3
