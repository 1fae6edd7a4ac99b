"""Column expressions for the status register and status notices."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    date_sub,
    find_in_set,
    floor,
    lit,
    nullifzero,
    try_element_at,
    unix_micros,
    unix_seconds,
    weekday,
)

from taxaledger.functions.constants import constant_array
from taxaledger.functions.logic import first_failure
from taxaledger.functions.text import as_column, is_present
from taxaledger.vocabulary import MAINLAND_TERRITORIES, THREAT_SCALE, THREATENED_CODES

# Composite key of a status: taxon, status type and territory.
STATUS_KEY = ("cd_ref", "lb_type_statut", "lb_adm_tr")

# Valid values of a notice's change_kind column.
SET = "set"
WITHDRAW = "withdraw"

_SECONDS_PER_DAY = 86_400


def has_status_type(*status_types: str) -> Column:
    """Check whether the row has one of the given status types."""
    return col("lb_type_statut").isin(*status_types)


def is_mainland() -> Column:
    """Check whether the row applies to the mainland as a whole."""
    return col("lb_adm_tr").isin(*MAINLAND_TERRITORIES)


def is_threatened(code: Column | str = "code_statut") -> Column:
    """Check whether the code is one of the threatened red-list categories."""
    return as_column(code).isin(*THREATENED_CODES)


def severity(code: Column | str = "code_statut") -> Column:
    """Return the code's 1-based position in `THREAT_SCALE`, or null if it is not listed."""
    return nullifzero(find_in_set(code, lit(",".join(THREAT_SCALE))))


def category(position: Column | str) -> Column:
    """Return the red-list category at `position` in `THREAT_SCALE`; the inverse of `severity`."""
    return try_element_at(constant_array(THREAT_SCALE, "string"), position)


def notice_rejection_reason() -> Column:
    """Return the first validation failure for a notice, or null if it is valid."""
    has_key = (
        col("cd_ref").isNotNull()
        & is_present("lb_type_statut")
        & is_present("lb_adm_tr")
    )
    return first_failure(
        {
            "no_time": col("issued_at").isNotNull(),
            "bad_kind": col("change_kind").isin(SET, WITHDRAW),
            "no_key": has_key,
        }
    )


def sets_status() -> Column:
    """Check whether the notice's change kind is `SET`."""
    return col("change_kind") == SET


def is_late() -> Column:
    """Check whether the notice was received more than 24 hours after it was issued."""
    return (
        unix_micros("received_at") - unix_micros("issued_at") > _SECONDS_PER_DAY * 10**6
    )


def issue_week_start() -> Column:
    """Return the Monday of the notice's issue week, in UTC regardless of the session time zone."""
    issue_date = date_from_unix_date(
        floor(unix_seconds("issued_at") / _SECONDS_PER_DAY).cast("int")
    )
    return date_sub(issue_date, weekday(issue_date))
