"""Fixed business rules of the claims preset: cause-of-death keywords, occupation
groups and state regions.  The values are those the claim analysis has always used,
including the misspelt keys that occur in real feeds."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cause-of-death categories, tried in this order as substrings of the lower-cased text.
REASON_RULES = [
    ("Cardiac", ["heart", "cardiac", "coronary", "myocardial"]),
    ("Cancer", ["cancer"]),
    ("Accident", ["accident", "fall", "road", "drowning", "murder", "gunshot"]),
    ("Respiratory", ["respiratory", "pneumonia", "lung", "copd"]),
    ("Kidney", ["kidney", "renal"]),
    ("Liver", ["liver"]),
    ("Diabetes", ["diabetes"]),
    ("Natural", ["natural"]),
    ("COVID", ["covid"]),
    ("Stroke", ["stroke"]),
]

# Occupation title (exact, case-sensitive) to occupation group.
OCCUPATION_GROUPS = {
    "Proprietor": "Business", "Business": "Business", "Businessman - Clerical": "Business",
    "Self-Empld (No Title Provided)": "Business", "Partner": "Business",
    "Director -  Administration": "Business",
    "Service": "Service", "Office Worker": "Service", "Manager": "Service",
    "Administrator": "Service",
    "Teacher": "Professional", "Doctor": "Professional", "Engineer - Civil": "Professional",
    "Engineer-Electrical/Electronic": "Professional", "Professional": "Professional",
    "Professor": "Professional", "Advocate": "Professional", "Pharmacist": "Professional",
    "Farmer": "Agriculture", "Agriculturaltist": "Agriculture",
    "Retired": "Retired", "Pensioner": "Retired",
    "Police - Constable/Sergeant": "Government", "Civil Service": "Government",
    "Military": "Government", "Armed Forces - Admin Staff": "Government",
    "Police - Administrative Staff": "Government", "Inspector - Police": "Government",
    "Railway - Manitenance Worker": "Government", "Railway-Tkt Colector/Inspector": "Government",
    "Post Office Clerical Staff": "Government",
    "Student": "Student", "Child": "Student",
    "Homemaker": "Homemaker", "NA": "Unknown",
}

# State or territory (exact, case-sensitive) to region.
STATE_REGIONS = {
    "Delhi": "North", "Haryana": "North", "Punjab": "North", "Himachal Pradesh": "North",
    "Jammu And Kashmir": "North", "Uttarakhand": "North", "Uttar Pradesh": "North",
    "Chandigarh": "North", "Rajasthan": "North",
    "Bihar": "East", "West Bengal": "East", "Jharkhand": "East", "Orissa": "East",
    "Assam": "East", "Meghalaya": "East", "Andaman And Nicobar": "East",
    "Maharashtra": "West", "Gujarat": "West", "Goa": "West",
    "Karnataka": "South", "Tamilnadu": "South", "Kerala": "South", "Andhra Pradesh": "South",
    "Telangana": "South", "Pondicherry": "South",
    "Madhya Pradesh": "Central", "Chhattisgarh": "Central",
}

UNKNOWN = "Unknown"
OTHER = "Other"


def classify_keywords(col: Column | str, rules=REASON_RULES, sentinel: str = "unknown",
                      sentinel_label: str = UNKNOWN, default: str = OTHER) -> Column:
    """First rule whose keyword occurs in the lower-cased text, inside words too.

    Text that equals ``sentinel`` after lower-casing (no trimming) gets
    ``sentinel_label``; anything else gets ``default``.  Runs as one CASE expression.
    """
    col = F.col(col) if isinstance(col, str) else col
    text = F.lower(col)
    expr = None
    for label, words in rules:
        cond = None
        for w in words:
            hit = text.contains(w)
            cond = hit if cond is None else (cond | hit)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.when(text == sentinel, sentinel_label).otherwise(default)


def map_lookup(col: Column | str, mapping: dict, default: str = OTHER) -> Column:
    """Exact-match lookup in a literal map; unmatched or null keys get ``default``.

    The map is a constant folded into the plan, so the lookup needs no join.
    """
    col = F.col(col) if isinstance(col, str) else col
    lit_map = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    return F.coalesce(F.try_element_at(lit_map, col), F.lit(default))


def lookup_occupation(col: Column | str = "pi_occupation") -> Column:
    """Occupation group; a null title counts as 'Unknown' and so falls to 'Other'."""
    col = F.col(col) if isinstance(col, str) else col
    return map_lookup(F.coalesce(col, F.lit(UNKNOWN)), OCCUPATION_GROUPS)


def lookup_region(col: Column | str = "pi_state") -> Column:
    return map_lookup(col, STATE_REGIONS)
