"""Policy columns of the hire filing: notification dates, flag recoding,
non-taxable allowance and the special-schedule article."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Job titles (lower-cased substrings) that work under the special schedule article.
SPECIAL_SCHEDULE_TITLES = ["guardia", "operador cctv", "recepcionista", "jefe de grupo"]
# Working days written for special-schedule roles and for everyone else.
ALL_WEEK = "Lunes,Martes,Miercoles,Jueves,Viernes,Sabado,Domingo"
WEEKDAYS = "Lunes,Martes,Miercoles,Jueves,Viernes"
AMOUNT_TYPE = "decimal(18,2)"


def notification_date(flag: Column, signing_date: Column) -> Column:
    """The raw signing date when the declaration is exactly '1', else ''."""
    return F.when(flag == F.lit("1"), signing_date).otherwise(F.lit(""))


def recode_flag(c: Column) -> Column:
    """'0' becomes 'No' and '1' becomes 'Si'; anything else, null included, stays."""
    return F.when(c == F.lit("0"), F.lit("No")).when(c == F.lit("1"), F.lit("Si")).otherwise(c)


def read_amount(c: Column) -> Column:
    """A plain decimal number; junk, empty text and null count 0 ('1.000' is 1)."""
    return F.coalesce(c.try_cast(AMOUNT_TYPE), F.lit(0).cast(AMOUNT_TYPE))


def sum_allowances(a: Column, b: Column) -> Column:
    return (read_amount(a) + read_amount(b)).cast(AMOUNT_TYPE)


def special_schedule(cargo: Column) -> Column:
    """Whether the lower-cased title holds one of the special-schedule roles; null is no."""
    lowered = F.lower(cargo)
    hit = F.lit(False)
    for title in SPECIAL_SCHEDULE_TITLES:
        hit = hit | F.coalesce(lowered.contains(title), F.lit(False))
    return hit


def article_38(cargo: Column) -> Column:
    return F.when(special_schedule(cargo), F.lit("Si")).otherwise(F.lit("No"))


def working_days(cargo: Column) -> Column:
    return F.when(special_schedule(cargo), F.lit(ALL_WEEK)).otherwise(F.lit(WEEKDAYS))
