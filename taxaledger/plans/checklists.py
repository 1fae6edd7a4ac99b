"""Selection rules and publication order for the fauna and flora checklists."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col

from taxaledger.functions.logic import all_of
from taxaledger.functions.taxa import field_group, is_accepted
from taxaledger.functions.text import is_present
from taxaledger.operators.frames import blanks_to_null
from taxaledger.operators.numbering import add_row_numbers
from taxaledger.sources.tables import read_table
from taxaledger.vocabulary import (
    ANIMALS,
    INFRASPECIFIC_RANKS,
    FAMILY,
    GENUS,
    MAINLAND_TERRITORIES,
    PLANTS,
    MAINLAND_PRESENCE_CODES,
    SPECIES,
)


@dataclass(frozen=True)
class Checklist:
    """Selection rules for a checklist.

    National statuses apply if issued for one of `territories`, or for any territory if it is None.
    A `grouped` checklist includes only taxa with a field group, exposed as the `groupe` column.
    """

    kingdom: str
    ranks: tuple[str, ...]
    sorted_by: tuple[str, ...]
    presence: tuple[str, ...] = MAINLAND_PRESENCE_CODES
    territories: tuple[str, ...] | None = None
    grouped: bool = False

    def tests(self) -> dict[str, Column]:
        """Return the predicates a taxonomy row must satisfy, keyed by exclusion reason."""
        predicates = {
            "kingdom": col("regne") == self.kingdom,
            "synonym": is_accepted(),
            "rank": col("rang").isin(*self.ranks),
            "presence": col("fr").isin(*self.presence),
        }
        return (
            {**predicates, "group": is_present(field_group())}
            if self.grouped
            else predicates
        )

    def taxa(self, taxref: DataFrame) -> DataFrame:
        """Filter the taxonomy to the taxa on this checklist."""
        selected = taxref.filter(all_of(self.tests().values()))
        return (
            selected.withColumn("groupe", field_group()) if self.grouped else selected
        )

    def takes_status(self) -> Column:
        """Return a predicate for register rows in the checklist's kingdom and territories."""
        in_kingdom = col("regne") == self.kingdom
        if self.territories is None:
            return in_kingdom
        return in_kingdom & col("lb_adm_tr").isin(*self.territories)

    def order(self) -> list[Column]:
        """Return the publication sort keys: names in byte order with nulls last, then taxon id."""
        return [asc_nulls_last(name) for name in (*self.sorted_by, "cd_ref")]


FAUNA = Checklist(
    kingdom=ANIMALS,
    ranks=(SPECIES, *INFRASPECIFIC_RANKS),
    sorted_by=("groupe", "nom_vern"),
    territories=MAINLAND_TERRITORIES,
    grouped=True,
)

# Plants are often recorded by genus or family only, so these ranks are listed too.
FLORA = Checklist(
    kingdom=PLANTS,
    ranks=(FAMILY, GENUS, SPECIES, *INFRASPECIFIC_RANKS),
    sorted_by=("lb_nom",),
)


def fauna_checklist_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the fauna checklist by field group and common name, with null names last per group."""
    taxa = FAUNA.taxa(read_table(spark, data_dir, "taxref"))
    names = blanks_to_null(taxa.select("groupe", "cd_ref", "lb_nom", "nom_vern"))
    return add_row_numbers(names, FAUNA.order(), "position")


def flora_checklist_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the flora checklist by scientific name."""
    taxa = FLORA.taxa(read_table(spark, data_dir, "taxref"))
    names = blanks_to_null(taxa.select("cd_ref", "lb_nom", "nom_complet", "famille"))
    return add_row_numbers(names, FLORA.order(), "position")
