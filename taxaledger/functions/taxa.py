"""Column expressions for the taxonomy table."""

from pyspark.sql import Column
from pyspark.sql.functions import col

from taxaledger.functions.logic import first_match
from taxaledger.functions.text import is_present
from taxaledger.vocabulary import AMPHIBIANS, BIRDS, MAMMALS, REPTILES

# Habitat codes for terrestrial mammals.
LAND_HABITATS = (3, 8)


def is_accepted() -> Column:
    """Check whether the row is the accepted name of its taxon rather than a synonym."""
    return col("cd_nom") == col("cd_ref")


def field_group() -> Column:
    """Return the group under which naturalists record an animal, or null if none applies."""
    order = col("ordre")
    animal_class = col("classe")
    is_bat = order == "Chiroptera"
    is_land_mammal = (animal_class == MAMMALS) & col("habitat").isin(*LAND_HABITATS)
    # Published group labels, in order of precedence.
    return first_match(
        {
            "Orthoptères": order == "Orthoptera",
            "Mammifères": is_land_mammal & is_present(order) & ~is_bat,
            "Coléoptères": order == "Coleoptera",
            "Odonates": order == "Odonata",
            "Amphibiens": animal_class == AMPHIBIANS,
            "Avifaune": animal_class == BIRDS,
            "Reptiles": col("group2_inpn") == REPTILES,
            "Lépidoptères": order == "Lepidoptera",
            "Chiroptères": is_bat,
        }
    )
