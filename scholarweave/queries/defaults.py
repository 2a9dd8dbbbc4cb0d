"""Default entities, search keywords and dates for job parameters."""

from datetime import date

AUTHOR_NAME = "Velna Orrisk"
TITLE = "Sparse Tavrel Sketches Revisited"
TITLES = (TITLE, "Editorial Note")
ORGANISATION = "Quorvex Institute"
LINK_TYPE = "cites"

AUTHOR_KEYWORDS = "EL or"
FAMILY_KEYWORDS = "orrisk"
TITLE_KEYWORDS = "C++ graph"

# Authorships on or after this UTC date form the incremental import.
IMPORT_DAY = date(2024, 12, 1)
# Collaborations are predicted as of this date.
PREDICTION_DAY = date(2024, 10, 1)
# The review job is restarted with a different scorer on this date.
RESTART_DAY = date(2024, 7, 1)
# The authorship replay stops and resumes on these dates.
REPLAY_STOPS = (date(2024, 5, 1), date(2024, 9, 1))
