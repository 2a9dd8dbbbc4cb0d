"""Size thresholds for choosing a job's plan. They affect execution, not results.

Approximate jobs may find different matches under different limits, but their error bounds hold.
Jobs read these values at run time, so an application can tune them for its cluster.
"""

# A scan with fewer partitions per core than this is considered small.
MIN_PARTITIONS_PER_CORE = 1
# Bounds on the rows per task in an iterative job or a pair expansion.
MIN_ROWS_PER_TASK = 25_000
MAX_ROWS_PER_TASK = 2_000_000

# A key with more rows than this is hot, and is salted into at most MAX_SALT_BUCKETS buckets.
ROWS_PER_SLICE = 1_000_000
MAX_SALT_BUCKETS = 4_096
# Caps the broadcast list of hot keys. A key left off the list has at most 1 / MAX_HOT_KEYS of the
# rows, which is a normal load for one task.
MAX_HOT_KEYS = 10_000
# Up to this many dangling ids are broadcast to avoid shuffling the link rows.
MAX_BROADCAST_IDS = 1_000_000

# Groups with more members than this are not expanded into pairs.
CROWD_SIZE = 256
# A neighbour shared by more members than this is a hub, and is left out of the all-pairs self-join.
HUB_SIZE = 512
# Hubs are still self-joined if that produces at most this many rows per neighbour-set entry.
HUB_MEETINGS_PER_ENTRY = 4
# Cohorts, and members with differing hubs, are compared in tiles of about this many per side.
PROFILES_PER_TILE = 256
# Neighbour sets up to this size are sorted or collected into an array; larger ones are only joined.
MAX_LISTED_SIZE = 2_000
# Up to this many memberships and pairs, sketches propagate along every edge. Above that, they are
# merged at host vertices.
MAX_SKETCHES_OVER_EDGES = 250_000
# A member that hosts more groups than this is split into multiple hosts.
GROUPS_PER_HOST = 1_000

# Limits on what one task holds in memory when it contracts groups or searches a subgraph.
MEMBERSHIPS_PER_CONTRACTION = 1_000_000
MAX_EDGES_PER_PIECE = 100_000

# A batch search scans this many names first, and runs a full scan only for unresolved queries.
NAMES_SEARCHED_FIRST = 10_000
# Approximate cap on the query text broadcast for one scan of the names.
QUERY_BYTES_PER_PASS = 32 * 2**20

# Up to this many batch keys are pushed down as a filter, so Parquet can skip the rest of a table.
MAX_FILTER_KEYS = 1_000
# Rows per page in a table clustered by key. A lookup reads about one page per key.
ROWS_PER_PAGE = 128
# Approximate number of keys in one lookup filter. Larger key sets take multiple lookups.
KEYS_PER_LOOKUP = 8_192
# Stored neighbour sets are updated incrementally after an import of up to this fraction of all
# links, and rebuilt otherwise.
MAX_PATCHED_FRACTION = 0.02

# A lexicon up to this size is inlined in the query plan. A larger one is joined.
MAX_INLINE_WORDS = 50_000
