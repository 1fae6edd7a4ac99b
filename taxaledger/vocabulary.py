"""Labels and codes used by the business rules, spelled exactly as in the source data."""

# Kingdoms (regne), classes (classe) and informal groups (group2_inpn).
ANIMALS = "Animalia"
PLANTS = "Plantae"
BIRDS = "Aves"
MAMMALS = "Mammalia"
AMPHIBIANS = "Amphibia"
REPTILES = "Reptiles"

# Taxonomic ranks (rang), from highest to lowest.
KINGDOM = "KD"
FAMILY = "FM"
GENUS = "GN"
SPECIES = "ES"
INFRASPECIFIC_RANKS = ("SSES", "VAR", "SVAR", "FO")
POPULATION = "POP"

# Presence codes (fr) of the taxa that occur on the mainland.
MAINLAND_PRESENCE_CODES = ("B", "C", "D", "E", "I", "J", "M", "P", "Q", "S")

# Status types (lb_type_statut): four national, then four local.
NATIONAL_RED_LIST = "Liste rouge nationale"
NATIONAL_PROTECTION = "Protection nationale"
HABITATS_DIRECTIVE = "Directive Habitat"
BIRDS_DIRECTIVE = "Directive Oiseaux"
REGIONAL_RED_LIST = "Liste rouge régionale"
REGIONAL_PROTECTION = "Protection régionale"
DEPARTMENTAL_PROTECTION = "Protection départementale"
ZNIEFF_DETERMINANT = "ZNIEFF Déterminantes"
REGIONAL_STATUS_TYPES = (REGIONAL_RED_LIST, REGIONAL_PROTECTION, ZNIEFF_DETERMINANT)
LOCAL_STATUS_TYPES = (*REGIONAL_STATUS_TYPES, DEPARTMENTAL_PROTECTION)

# Territories (lb_adm_tr): the names for mainland France, and the two regions that have patches.
MAINLAND_TERRITORIES = ("France métropolitaine", "France")
AURA = "Auvergne-Rhône-Alpes"
PACA = "Provence-Alpes-Côte-d'Azur"

# Red-list categories in increasing order of severity. Codes such as DD, NA and RE are unranked.
THREAT_SCALE = ("LC", "NT", "VU", "EN", "CR")
THREATENED_CODES = ("VU", "EN", "CR")

# Seasons of the bird red lists.
BREEDING = "N"
WINTERING = "H"
PASSAGE = "P"
SEASONS = (BREEDING, WINTERING, PASSAGE)

# Representations of a true flag and a missing value in published tables.
YES = "Oui"
MISSING = "NA"
