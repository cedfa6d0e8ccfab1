-- Every stored ledger row of every filing kind, as stored.
SELECT flujo, id, rut, fecha_contrato, estado, detalle, fecha_carga FROM filing_ledger
