"""Codes and sentinel values used in the operational tables and the mart."""

# Boolean flags. Only an exact match on FLAG_YES is true; anything else, including null, is false.
FLAG_YES = "S"
NO = "N"

# Status of a reserved prescription number.
STATUS_AVAILABLE = "D"
STATUS_USED = "U"

# A unit registered nationwide has no state.
NATIONWIDE = "BR"
UNKNOWN_STATE = "--"

# Labels for total rows. The workforce facts (census, sign-ups, monthly issuers, activity spans)
# have no row for the unknown state and reuse its label for their total.
WORKFORCE_TOTAL = "--"
ALL_STATES = "**"
ALL_TYPES = 0

# Placeholders for missing text and for the low-frequency categories of a distribution.
NOT_INFORMED = "NAO_INFORMADO"
OTHERS = "Outros"

# Institution key prefixes: a single unit, or all units that share a facility code.
UNIT_PREFIX = "UNIDADE:"
FACILITY_PREFIX = "CNES:"
