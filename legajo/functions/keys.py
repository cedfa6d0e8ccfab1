"""Filing keys, ledger keys and the success rule for filing outcomes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from legajo.functions.dates import format_ymd
from legajo.functions.text import normalize_rut, strip_ws

# Outcome states that mean the filing went through, compared stripped and lower-cased.
SUCCESS_STATES = ["exitoso", "terminado", "ok"]
# An 'Error' whose message says the worker is already employed also counts as filed.
ALREADY_EMPLOYED = "Ya tienes una relación laboral vigente"


def filing_key(rut: Column, date: Column) -> Column:
    """``<normalized rut>_<yyyy-MM-dd>``; an unparsed date leaves ``<rut>_``; null rut, null key."""
    return F.when(rut.isNotNull(),
                  F.concat(normalize_rut(rut), F.lit("_"), F.coalesce(format_ymd(date), F.lit(""))))


def ledger_key(id_: Column, rut: Column, fecha_contrato: Column) -> Column:
    """Stored id, else stripped rut, '_' and the contract date; then stripped and dot-free."""
    raw = F.coalesce(id_, F.concat(strip_ws(rut), F.lit("_"), format_ymd(fecha_contrato)))
    return F.replace(strip_ws(raw), F.lit("."), F.lit(""))


def is_successful(estado: Column, detalle: Column) -> Column:
    """Whether an outcome row counts as filed; never null."""
    ok_state = F.lower(strip_ws(estado)).isin(SUCCESS_STATES)
    already = (estado == F.lit("Error")) & detalle.contains(ALREADY_EMPLOYED)
    return F.coalesce(ok_state, F.lit(False)) | F.coalesce(already, F.lit(False))


def outcome_id(rut: Column, fecha: Column) -> Column:
    """Id of a posted filing outcome: the rut as given, '_', the parsed date."""
    return F.concat(rut, F.lit("_"), format_ymd(fecha))


def client_outcome_id(given: Column, cliente: Column, endpoint: Column, rut: Column,
                      fecha_referencia: Column) -> Column:
    """The posted id, else ``cliente_endpoint_rut_yyyy-MM-dd`` with an empty rut segment."""
    built = F.concat_ws("_", cliente, endpoint, F.coalesce(rut, F.lit("")),
                        format_ymd(fecha_referencia.cast("date")))
    return F.coalesce(given, built)
