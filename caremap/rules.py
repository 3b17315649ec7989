"""Reference values of the registry domain.

Every operator takes these as arguments with the values below as defaults, so
another region, rule set or null-token list can be passed without code changes.
"""

from __future__ import annotations

# The 13 departments of the southern region (code, name), in code order.
REGION_DEPARTMENTS: tuple[tuple[str, str], ...] = (
    ("09", "Ariège"),
    ("11", "Aude"),
    ("12", "Aveyron"),
    ("30", "Gard"),
    ("31", "Haute-Garonne"),
    ("32", "Gers"),
    ("34", "Hérault"),
    ("46", "Lot"),
    ("48", "Lozère"),
    ("65", "Hautes-Pyrénées"),
    ("66", "Pyrénées-Orientales"),
    ("81", "Tarn"),
    ("82", "Tarn-et-Garonne"),
)
REGION_CODES: tuple[str, ...] = tuple(code for code, _ in REGION_DEPARTMENTS)
REGION_NAME = "Occitanie"

# Text values that the delimited-file reader turns into nulls.
NULL_TOKENS: tuple[str, ...] = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Raw facility columns kept by curation, in output order.
FACILITY_COLUMNS: tuple[str, ...] = (
    "nofinesset", "nofinessej", "rs", "rslongue", "departement", "commune",
    "complrs", "compldistrib", "numvoie", "typvoie", "voie", "compvoie",
    "lieuditbp", "libdepartement", "libcategetab", "libcategagretab",
    "coordxet", "coordyet",
)
# Raw care-activity columns kept by curation.
ACTIVITY_COLUMNS: tuple[str, ...] = (
    "nofinesset", "rsej", "libactivite", "libmodalite", "libforme", "datefin",
)
# Raw equipment columns kept by curation.
EQUIPMENT_COLUMNS: tuple[str, ...] = (
    "nofinesset", "nofinessej", "libde", "libta", "libclient", "capinstot",
)

# A classifier is an ordered list of (group label, keywords). The first group
# with a keyword that is a plain substring of the text wins; no match gives
# the fallback label.
Rules = tuple[tuple[str, tuple[str, ...]], ...]
FALLBACK_GROUP = "Autres"

# Care-activity groups, matched on the lower-cased label (accents matter).
ACTIVITY_RULES: Rules = (
    ("Greffe", ("greffe",)),
    ("Soins de suite", ("soins de suite",)),
    ("Chirurgie", ("chirurgie",)),
    ("Médecine d'urgence", ("médecine d'urgence",)),
    ("Médecine", ("médecine",)),
    ("Psychiatrie", ("psychiatrie",)),
    ("AMP DPN", ("amp dpn",)),
    ("Cancer", ("cancer",)),
    ("Gynécologie", ("gynécologie",)),
    ("Soins de longue durée", ("soins de longue durée",)),
    ("Insuffisance rénale", ("insuffisance rénale",)),
    ("Examen génétique", ("examen des caractéristiques génétiques",)),
)

# Equipment groups, matched on the folded label (no accents, lower case).
EQUIPMENT_RULES: Rules = (
    ("Personnes âgées", ("ehpad", "personnes agees", "maison de retraite",
                         "hebergement pour personnes agees")),
    ("Enfance", ("ime", "itep", "sessad", "enfance", "enfant", "educatif",
                 "pedagogique", "cmpp", "scolarisation")),
    ("Handicap", ("handicap", "handicape", "adapte")),
    ("Aide et soins à domicile", ("a domicile", "aide a domicile",
                                  "soins a domicile")),
    ("Aide psychologique", ("psychologique", "psy", "psychiatrie")),
    ("Hébergement", ("hebergement", "maison relais", "pension de famille",
                     "accueil temporaire")),
    ("Social", ("social", "service social", "intervention educative",
                "club prevention")),
    ("Réinsertion et adaptation", ("reinsertion", "adaptation",
                                   "rehabilitation", "protection des majeurs")),
    ("Aidants", ("aidant",)),
    ("Cure", ("cure",)),
)

# Facility groups, matched on the lower-cased category label (accents matter;
# a keyword with capitals can never match lower-cased text).
FACILITY_RULES: Rules = (
    ("Hopitaux cliniques", ("hospital", "clinique", "soins", "dialyse", "ssr",
                            "had", "cancer")),
    ("Médico-social handicap", (
        "handicap", "ime", "itep", "mas", "fam", "esat", "sensoriel",
        "e.s.a.t.", "i.m.e.", "i.t.e.p.", "m.a.s.", "s.a.v.s.", "foyer de vie",
        "entreprise adaptée", "esat", "institut d'éducation motrice",
        "service mandataire judiciaire à la protection des majeurs",
        "c.a.m.s.p.")),
    ("Personnes âgées", ("ehpad", "ehpa", "autonomie", "personnes âgées",
                         "longue durée", "personnes agées")),
    ("Social / Hébergement", ("chrs", "casa", "c.a.d.a", "hébergement",
                              "foyer", "maison relais")),
    ("Soins de ville", (
        "pharmacie", "centre de santé", "maison de santé", "laboratoire",
        "c.m.p.", "cabinet", "infirmier", "kinésithérapeute", "dentiste",
        "opticien",
        "structure dispensatrice à domicile d'oxygène à usage médical",
        "maison médicale de garde (MMG)")),
    ("Prévention / Santé publique", ("prévention", "vaccination", "dépistage",
                                     "csapa", "caarud")),
    ("Enfance / Protection", (
        "enfance", "camsp", "aemo", "aed", "pouponnière", "maison d'enfants",
        "educative", "protection maternelle et infantile",
        "protection infantile", "pmi", "p.m.i.")),
    ("Coordination / Administration", ("cpts", "mdph", "coordination",
                                       "groupement")),
    ("Centres d'accueil", ("centre d'accueil", "accueil")),
    ("Ecoles", ("ecoles",)),
)

# Earlier care-activity groups: the live rules with the last group named
# after its full label.
LEGACY_ACTIVITY_RULES: Rules = ACTIVITY_RULES[:-1] + (
    ("Examen des caractéristiques génétiques",
     ("examen des caractéristiques génétiques",)),
)

# Earlier equipment groups, matched on folded text.
LEGACY_EQUIPMENT_RULES: Rules = (
    ("Personnes âgées", ("ehpad", "personnes agees",
                         "hebergement pour personnes agees",
                         "maison de retraite",
                         "hbergement pour personnes agees dependantes")),
    ("Enfance", ("ime", "itep", "sessad", "enfance", "enfant", "educatif",
                 "pedagogique", "cmpp", "scolarisation", "educative",
                 "c.m.p.p.")),
    ("Handicap", ("handicap", "handicape", "handicapes", "handicapees",
                  "adapte")),
    ("Aide et soins à domicile", ("soins a domicile", "aide a domicile",
                                  "service a domicile", "a domicile")),
    ("Aide psychologique", ("psychologique", "psy", "psychiatrie", "cmpp")),
    ("Hébergement", ("hebergement", "maison relais", "pension de famille",
                     "maisons relais", "accueil temporaire")),
    ("Social", ("social", "clico", "service social", "intervention educative",
                "club prevention")),
    ("Réinsertion et adaptation", ("reinsertion", "adaptation",
                                   "rehabilitation", "protection des majeurs")),
    ("Aidants", ("aidant", "aidants")),
    ("Cure", ("cure",)),
)

# The eleven facility group labels a listing filter accepts.
FACILITY_GROUPS: tuple[str, ...] = tuple(g for g, _ in FACILITY_RULES) + (FALLBACK_GROUP,)

# Minimum data lines expected in each landing source; the facility file is
# not checked.
SOURCE_MIN_ROWS: tuple[tuple[str, int], ...] = (
    ("equipements_sociaux.csv", 5000),
    ("activites_soins.csv", 5000),
    ("communes.csv", 30000),
)

# Landing files: (file name, separator, raw table, columns its jobs need).
LANDING_FILES: tuple[tuple[str, str, str, tuple[str, ...]], ...] = (
    ("etablissements.txt", ";", "registre_etab",
     ("nofinesset", "departement", "commune", "coordxet", "coordyet",
      "libcategetab")),
    ("activites_soins.csv", ";", "registre_soins", ("nofinesset", "libactivite")),
    ("equipements_sociaux.csv", ";", "registre_equip", ("nofinesset", "libde")),
    ("communes.csv", ",", "ref_communes", ("code_insee",)),
)

# Plausible WGS84 ranges for the mainland (degrees, bounds inclusive).
LATITUDE_RANGE = (41.0, 52.0)
LONGITUDE_RANGE = (-5.0, 10.0)

# Listing page bounds.
DEFAULT_PAGE_SIZE = 100
MAX_PAGE_SIZE = 1000
DEFAULT_TOP_K = 10
MAX_TOP_K = 50
