"""Fixed vocabularies of the monthly activity reports.

Every list here is a default; operators take them as arguments so a caller
can analyse reports written with other labels.
"""

# Month headers of the hand-made report matrix, January to December (short spellings).
MONTH_SHORT_NAMES = [
    "JANVIER", "FEVRIER", "MARS", "AVRIL", "MAI", "JUIN",
    "JUILLET", "AOÛT", "SEPTEM", "OCTOB", "NOVEM", "DÉCEM",
]

# Full French month names, January to December, as used for season profiles.
MONTH_FULL_NAMES = [
    "JANVIER", "FEVRIER", "MARS", "AVRIL", "MAI", "JUIN",
    "JUILLET", "AOÛT", "SEPTEMBRE", "OCTOBRE", "NOVEMBRE", "DÉCEMBRE",
]

# Column names of a CSV report matrix once lower-cased and stripped of accents:
# the short spelling of each month, and the full spelling where it differs (months 9-12).
MATRIX_SHORT_COLUMNS = [
    "janvier", "fevrier", "mars", "avril", "mai", "juin",
    "juillet", "aout", "septem", "octob", "novem", "decem",
]
MATRIX_FULL_COLUMNS = {9: "septembre", 10: "octobre", 11: "novembre", 12: "decembre"}

# Required columns of the analysis input format, in this order.
REQUIRED_MATRIX_COLUMNS = ["service"] + MATRIX_SHORT_COLUMNS + ["totaux"]

# The two key services that carry staffing efficiency: consultants (C) and consultations (V).
CONSULTANTS = "Nombre de consultants"
CONSULTATIONS = "Nombre de consultations"
KEY_SERVICES = [CONSULTANTS, CONSULTATIONS]

# Services checked when a converted workbook is validated (the misspelling is how the files write it).
COVERAGE_KEY_SERVICES = [
    "Nombre de consultants",
    "Nombre de consultations",
    "Nombre de consultants <5 ans",
    "Nombre de consultants >5 ans",
    "Nombre de conslutations <5 ans",
    "Nombre de conslutations >5 ans",
]

# Service families of the dashboard: case-insensitive substrings of the label.
FAMILY_PATTERNS = [
    "Nombre de consultants",
    "Nombre de consultations",
    "Nombre de consultants <5 ans",
]

# Service categories: a label (lower-cased) falls in a category when it contains any substring.
CATEGORY_RULES = [
    ("Consultations", ["consultation"]),
    ("Consultants", ["consultant"]),
    ("Vaccinations", ["vaccin"]),
    ("Pathologies", ["paludisme", "diarrhée", "toux", "fièvre", "ira"]),
    ("Démographie", ["<5 ans", ">5 ans", "femme", "homme"]),
    ("Prénatal", ["cpn", "prénatale", "grossesse"]),
    ("Traitements", ["pansement", "injection", "perfusion", "chirurgie"]),
]
RESIDUAL_CATEGORY = "Autre"
UNMATCHED_CATEGORY = "Non classé"

# Workbook header aliases: (header as written, column it fills), in the converter's order.
HEADER_ALIASES = [
    ("JANVIER", "JANVIER"),
    ("FEVRIER", "FEVRIER"),
    ("MARS", "MARS"),
    ("T1", "T1"),
    ("AVRIL", "AVRIL"),
    ("MAI", "MAI"),
    ("JUIN", "JUIN"),
    ("T2", "T2"),
    ("S1", "S1"),
    ("JUILLET", "JUILLET"),
    ("AOÛT", "AOÛT"),
    ("SEPTEM", "SEPTEMBRE"),
    ("SEPTEMBRE", "SEPTEMBRE"),
    ("T3", "T3"),
    ("T3 TO", "T3 TO"),
    ("T3.1", "T3 TO"),
    ("T3_2", "T3 TO"),
    ("OCTOB", "OCTOBRE"),
    ("OCTOBRE", "OCTOBRE"),
    ("NOVEM", "NOVEMBRE"),
    ("NOVEMBRE", "NOVEMBRE"),
    ("DÉCEM", "DÉCEMBRE"),
    ("DÉCEMBRE", "DÉCEMBRE"),
    ("T4", "T4"),
    ("TOTAUX", "TOTAUX"),
]

# Columns of a converted workbook row, in output order.
WORKBOOK_COLUMNS = [
    "JANVIER", "FEVRIER", "MARS", "T1", "AVRIL", "MAI", "JUIN", "T2", "S1",
    "JUILLET", "AOÛT", "SEPTEMBRE", "T3", "T3 TO", "OCTOBRE", "NOVEMBRE",
    "DÉCEMBRE", "T4", "TOTAUX",
]

# Keywords that mark a workbook header row (compared with trimmed, upper-cased cells).
HEADER_KEYWORDS = [
    "JANVIER", "FEVRIER", "MARS", "T1", "AVRIL", "MAI", "JUIN", "T2",
    "S1", "JUILLET", "AOÛT", "SEPTEMBRE", "SEPTEM", "T3", "T3.1", "T3 TO",
    "OCTOBRE", "OCTOB", "NOVEMBRE", "NOVEM", "DÉCEMBRE", "DÉCEM", "T4",
    "TOTAUX", "PAGE", "SERVICE", "DESCRIPTION", "UNNAMED: 1",
]

# Declared subtotals of a workbook row and the months they add up.
SUBTOTAL_MONTHS = [
    ("T1", [1, 2, 3]),
    ("T2", [4, 5, 6]),
    ("S1", [1, 2, 3, 4, 5, 6]),
    ("T3", [7, 8, 9]),
    ("T4", [10, 11, 12]),
    ("TOTAUX", list(range(1, 13))),
]

# Model parameters of the batch analysis.
DEFAULT_HORIZON = 6
MIN_HISTORY = 12
SEASON_HIGH = 1.1
SEASON_LOW = 0.9
ENSEMBLE_WEIGHTS = {"trend_seasonal": 0.4, "arima": 0.3, "forest": 0.3}
UNIT_COST = 1000.0
ANNUAL_FACTOR = 12
