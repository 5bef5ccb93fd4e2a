"""Record layouts of the employer-contribution payment feed.

One layout per output table, in output column order. Positions are 1-based
character offsets in the 348-character payload. Conversions:

- ``text``: spaces trimmed, blank as null; ``clean``: the text cleaner first.
- ``amount``: ASCII digits only, else 0, with implied decimals, as
  ``decimal(length, scale)``.
- ``date``: strict ``yyyyMMdd``, invalid as null; ``date_or_1900``: invalid as
  1900-01-01.
- ``office``: a zero delegation code becomes '99'; ``masked_credit``: ten '?'
  become ten zeros; ``base62``: three packed base-62 characters in cents.

Context columns come from the line's position in its file: ``transfer_date``,
``bank``, ``folio`` and ``batch_seq``; ``fec_pago`` comes from the group's
payment line and ``fecha_carga`` is the file header's transfer date.
"""

from __future__ import annotations

from pyspark.sql.types import DecimalType, IntegerType

from tessera.operators.layout import Field, amount, const, ctx, sl

INT = IntegerType()
ZERO_PENALTY = DecimalType(9, 2)


def _diagnostics() -> list[Field]:
    return [
        sl("cve_resultado_operacion", 338, 2),
        sl("cve_diagnostico_1", 340, 3),
        sl("cve_diagnostico_2", 343, 3),
        sl("cve_diagnostico_3", 346, 3),
    ]


def _key_parts(start: int) -> list[Field]:
    return [
        sl("cve_patron", start, 8),
        sl("cve_modalidad", start + 8, 2),
        sl("dig_verificador", start + 10, 1),
    ]


RECORD_TYPE = ctx("cve_tipo_registro", "record_type", "text")

BATCH_HEADER = [
    sl("fec_transferencia", 15, 8, "date"),
    sl("num_consecutivo_dia", 23, 3),
    RECORD_TYPE,
    sl("cve_identif_servicio", 1, 2),
    sl("cve_identif_operacion", 3, 2),
    sl("cve_tipo_entidad_origen", 5, 2),
    sl("cve_entidad_origen", 7, 3),
    sl("cve_tipo_entidad_destino", 10, 2),
    sl("cve_entidad_destino", 12, 3),
    sl("cve_modalidad_recepcion", 26, 2),
    *_diagnostics(),
]

BANK_HEADER = [
    sl("cve_entidad_origen", 7, 3),
    sl("fec_transferencia", 15, 8, "date"),
    sl("num_consecutivo_dia", 23, 3),
    RECORD_TYPE,
    sl("cve_identif_servicio", 1, 2),
    sl("cve_identif_operacion", 3, 2),
    sl("cve_tipo_entidad_origen", 5, 2),
    sl("cve_tipo_entidad_destino", 10, 2),
    sl("cve_entidad_destino", 12, 3),
    sl("cve_modalidad_recepcion", 26, 2),
    sl("cve_identif_version_pagos_pat", 28, 3),
    *_diagnostics(),
]

EMPLOYER_HEADER = [
    sl("cve_reg_patronal", 1, 11, "clean"),
    sl("num_periodo_pago", 25, 6),
    sl("num_folio_sua", 31, 6),
    ctx("fec_transferencia", "transfer_date"),
    ctx("cve_entidad_origen", "bank", "text"),
    ctx("num_consecutivo_dia", "batch_seq", "text"),
    RECORD_TYPE,
    sl("rfc_patron", 12, 13, "clean"),
    sl("des_razon_social", 37, 50, "clean"),
    sl("dom_calle_colonia", 87, 40, "clean"),
    sl("dom_poblacion_mpio_delegacion", 127, 40, "clean"),
    sl("cve_entidad_federativa", 167, 2),
    sl("cve_codigo_postal", 169, 5, "clean"),
    sl("dom_telefono", 174, 15, "clean"),
    amount("imp_prima_riesgo_trabajo", 189, 7, 5),
    sl("fec_prima_riesgo_trabajo", 196, 6),
    sl("des_actividad_economica", 202, 40, "clean"),
    sl("cve_delegacion", 242, 2, "office"),
    sl("cve_subdelegacion", 244, 2, "office"),
    sl("cve_area_geografica_cnsm", 246, 1),
    amount("por_aport_infonavit", 247, 2, 1),
    sl("ind_conv_reembolso_subsidios", 249, 1),
    sl("cve_tipo_cotizacion", 250, 1),
    sl("num_tdias_cot_per_sin_incidenc", 251, 7),
    sl("num_trabajadores_cotizantes", 258, 9),
    sl("cve_tipo_documento", 267, 2),
    sl("num_credito", 269, 9),
    *_diagnostics(),
    ctx("fec_pago", "fec_pago"),
    *_key_parts(1),
    const("tipo_orig", 1, INT),
]

WORKER_DETAIL = [
    sl("cve_nss", 31, 11),
    sl("cve_reg_patronal", 1, 11),
    sl("num_periodo_pago", 25, 6),
    ctx("fec_transferencia", "transfer_date"),
    ctx("cve_entidad_origen", "bank", "text"),
    ctx("num_folio_sua", "folio", "text"),
    ctx("num_consecutivo_dia", "batch_seq", "text"),
    RECORD_TYPE,
    sl("rfc_patron", 12, 13),
    sl("rfc_trabajador", 42, 13, "clean"),
    sl("cve_curp", 55, 18, "clean"),
    sl("num_cred_infonavit", 73, 10, "masked_credit"),
    sl("fec_ini_dcto_cred_infonavit", 83, 8, "date_or_1900"),
    sl("num_mov_periodo", 91, 2),
    sl("nom_trabajador", 93, 50, "clean"),
    amount("imp_ult_sal_dia_int_periodo", 143, 7, 2),
    sl("tip_trabajador", 150, 1),
    sl("cve_jornada_semana_reducida", 151, 1),
    sl("num_dias_cotizados_mes", 152, 2),
    sl("num_dias_incapacidad_mes", 154, 2),
    sl("num_dias_ausentismo_mes", 156, 2),
    amount("imp_cuota_fija_eym", 158, 7, 2),
    amount("imp_cuota_excedente_eym", 165, 7, 2),
    amount("imp_prest_dinero_eym", 172, 7, 2),
    amount("imp_gastos_medicos_pensionados", 179, 7, 2),
    amount("imp_riesgos_trabajo", 186, 7, 2),
    amount("imp_invalidez_vida", 193, 7, 2),
    amount("imp_guarderias_prest_sociales", 200, 7, 2),
    amount("imp_act_recargos_4seg_imss", 207, 7, 2),
    sl("num_dias_cotizados_bim", 214, 2),
    sl("num_dias_incapacidad_bim", 216, 2),
    sl("num_dias_ausentismo_bim", 218, 2),
    amount("imp_retiro", 220, 7, 2),
    amount("imp_act_recargos_retiro", 227, 7, 2),
    amount("imp_ces_vej_pat", 234, 7, 2),
    amount("imp_ces_vej_obr", 241, 7, 2),
    amount("imp_act_recargos_ces_vej", 248, 7, 2),
    amount("imp_aport_voluntarias", 255, 7, 2),
    amount("imp_aport_patronal_infonavit", 262, 7, 2),
    amount("imp_amort_cred_infonavit", 269, 7, 2),
    sl("imp_cuota_excedente", 276, 3, "base62"),
    sl("imp_prest_dinero", 279, 3, "base62"),
    sl("imp_gastos_medicos_pen_cod", 282, 3, "base62"),
    sl("imp_invalidez_vida_cod", 285, 3, "base62"),
    sl("imp_ces_vej", 288, 3, "base62"),
    sl("cve_municipio", 291, 3),
    sl("cve_des_aport_vivienda", 294, 2),
    amount("imp_taport_pat_infonavit_se", 296, 7, 2),
    amount("imp_tamort_cred_infonavit_se", 303, 7, 2),
    sl("cve_resultado_operacion", 338, 2),
    sl("cve_diagnostico_confronta", 310, 2),
    sl("cve_diagnostico_1", 340, 3),
    sl("cve_diagnostico_2", 343, 3),
    sl("cve_diagnostico_3", 346, 3),
    ctx("fec_pago", "fec_pago"),
    *_key_parts(1),
    const("tipo_orig", 1, INT),
]

EMPLOYER_SUMMARY = [
    sl("cve_reg_patronal", 1, 11),
    sl("num_folio_sua", 31, 6),
    sl("num_periodo_pago", 25, 6),
    ctx("fec_transferencia", "transfer_date"),
    ctx("cve_entidad_origen", "bank", "text"),
    ctx("num_consecutivo_dia", "batch_seq", "text"),
    RECORD_TYPE,
    sl("rfc_patron", 12, 13),
    amount("tasa_act_empleada", 37, 10, 6),
    amount("tasa_recargos_empleada", 47, 10, 6),
    amount("imp_cuota_fija_eym", 57, 9, 2),
    amount("imp_cuota_excedente_eym", 66, 9, 2),
    amount("imp_prest_dinero_eym", 75, 9, 2),
    amount("imp_gastos_medicos_pensionados", 84, 9, 2),
    amount("imp_riesgos_trabajo", 93, 9, 2),
    amount("imp_invalidez_vida", 102, 9, 2),
    amount("imp_guarderia_prest_sociales", 111, 9, 2),
    amount("imp_stot_4seg_imss", 120, 11, 2),
    amount("imp_act_4seg_imss", 131, 9, 2),
    amount("imp_recargos_4seg_imss", 140, 9, 2),
    amount("imp_retiro", 149, 9, 2),
    amount("imp_ces_vej", 158, 9, 2),
    amount("imp_stot_retiro_ces_vej", 167, 11, 2),
    amount("imp_act_retiro_ces_vej", 178, 9, 2),
    amount("imp_rec_retiro_ces_vej", 187, 9, 2),
    amount("imp_aport_voluntarias", 196, 11, 2),
    amount("imp_aport_patr_infonavit_ci", 207, 9, 2),
    amount("imp_aport_patr_infonavit_ac", 216, 9, 2),
    amount("imp_amort_cred_infonavit", 225, 9, 2),
    amount("imp_ac_appat_am_crd_infonavit", 234, 9, 2),
    amount("imp_rec_appat_am_crd_infonavit", 243, 9, 2),
    amount("imp_aport_complementarias", 252, 9, 2),
    *_diagnostics(),
    ctx("fec_pago", "fec_pago"),
    *_key_parts(1),
    const("imp_multa_imss", 0, ZERO_PENALTY),
    const("imp_act_multa_imss", 0, ZERO_PENALTY),
    const("imp_multa_rcv", 0, ZERO_PENALTY),
    const("imp_act_multa_rcv", 0, ZERO_PENALTY),
    const("tipo_orig", 1, INT),
]

PAYMENT_VALIDATION = [
    sl("cve_reg_patronal", 1, 11),
    sl("num_folio_sua", 31, 6),
    sl("num_periodo_pago", 25, 6),
    ctx("fec_transferencia", "transfer_date"),
    ctx("num_consecutivo_dia", "batch_seq", "text"),
    ctx("cve_entidad_origen", "bank", "text"),
    RECORD_TYPE,
    sl("rfc_patron", 12, 13),
    amount("suma_tasas_recargos_act", 37, 10, 6),
    sl("tamano_archivo", 47, 10),
    sl("fec_limite_pago", 57, 8, "date"),
    sl("num_discos", 65, 2),
    sl("version_sua", 67, 4),
    amount("imp_tdep_cta_imss_cuatro", 71, 12, 2),
    amount("imp_tdep_cta_imss_rcv", 83, 12, 2),
    amount("imp_tdep_cta_infonavit_ap_pat", 95, 12, 2),
    amount("imp_tdep_cta_infonavit_am_cred", 107, 12, 2),
    sl("ref_checksum_sua", 119, 19),
    amount("imp_cuota_fija", 138, 9, 2),
    amount("imp_cuota_excedente_patronal", 147, 9, 2),
    amount("imp_cuota_excedente_obrero", 156, 9, 2),
    amount("imp_prest_dinero_patronal", 165, 9, 2),
    amount("imp_prest_dinero_obrero", 174, 9, 2),
    amount("imp_gastos_med_pensionados_pat", 183, 9, 2),
    amount("imp_gastos_med_pensionados_obr", 192, 9, 2),
    amount("imp_riesgos_de_trabajo", 201, 9, 2),
    amount("imp_inv_vida_patronal", 210, 9, 2),
    amount("imp_inv_vida_obrero", 219, 9, 2),
    amount("imp_guarderias_prest_sociales", 228, 9, 2),
    sl("fac_reversion_cf", 237, 3),
    sl("fac_reversion_exc_patronal", 240, 3),
    sl("fac_reversion_exc_obrero", 243, 3),
    sl("fac_reversion_pd_patronal", 246, 3),
    sl("fac_reversion_pd_obrero", 249, 3),
    sl("fac_reversion_gmp_patronal", 252, 3),
    sl("fac_reversion_gmp_obrero", 255, 3),
    sl("fac_reversion_rt", 258, 3),
    sl("fac_reversion_iv_patronal", 261, 3),
    sl("fac_reversion_iv_obrero", 264, 3),
    sl("fac_reversion_gps", 267, 3),
    amount("fac_ausentismo", 270, 3, 2),
    *_diagnostics(),
    ctx("fec_pago", "fec_pago"),
    *_key_parts(1),
    const("tipo_orig", 1, INT),
]

PAYMENT = [
    sl("reg_patron", 11, 11),
    sl("fol_sua", 23, 6),
    sl("per_pago", 29, 6),
    ctx("fec_tran", "transfer_date"),
    ctx("cve_entidad_origen", "bank", "text"),
    ctx("cons_dia", "batch_seq", "text"),
    sl("fec_pago", 35, 8, "date"),
    ctx("tipo_registro", "record_type", "text"),
    sl("id_serv", 1, 2),
    sl("pla_suc", 3, 8),
    sl("inf_pat", 22, 1),
    sl("fec_val_rcv", 43, 8, "date"),
    sl("fec_val_imss", 51, 8, "date"),
    amount("imp_imss", 59, 12, 2),
    amount("imp_rcv", 71, 12, 2),
    amount("imp_apo_pat", 83, 12, 2),
    amount("imp_amor_info", 95, 12, 2),
    sl("res_oper", 338, 2),
    sl("diag_1", 340, 3),
    sl("diag_2", 343, 3),
    sl("diag_3", 346, 3),
    *_key_parts(11),
]


def _trailer_block(block: str, start: int, suffix: str, count_name: str | None = None) -> list[Field]:
    """A count and four amounts of one block (06, 07 or 08) of a trailer."""
    return [
        sl(count_name or f"tot_regs_{block}{suffix}", start, 10),
        amount(f"tot_4seg_imss_regs_{block}{suffix}", start + 10, 14, 2),
        amount(f"tot_rcv_regs_{block}{suffix}", start + 24, 14, 2),
        amount(f"tot_vivienda_regs_{block}{suffix}", start + 38, 14, 2),
        amount(f"tot_acv_regs_{block}{suffix}", start + 52, 14, 2),
    ]


DATE_TRAILER = [
    sl("cve_entidad_origen", 7, 3),
    ctx("fec_transferencia", "fecha_carga"),
    ctx("num_consecutivo_dia", "batch_seq", "text"),
    sl("fec_pago", 23, 8, "date"),
    RECORD_TYPE,
    sl("cve_identif_servicio", 1, 2),
    sl("cve_identif_operacion", 3, 2),
    sl("cve_tipo_entidad_origen", 5, 2),
    sl("cve_tipo_entidad_destino", 10, 2),
    sl("cve_entidad_destino", 12, 3),
    sl("fec_val_rcv", 31, 8, "date"),
    sl("fec_val_4seg_imss_acv_vivienda", 39, 8, "date"),
    *_trailer_block("06", 47, "_fec_pago"),
    *_trailer_block("07", 113, "_fec_pago"),
    *_trailer_block("08", 179, "_fec_pago"),
    *_diagnostics(),
]

BANK_TRAILER = [
    sl("cve_entidad_origen", 7, 3),
    ctx("fec_transferencia", "transfer_date"),
    RECORD_TYPE,
    sl("cve_identif_servicio", 1, 2),
    sl("cve_identif_operacion", 3, 2),
    sl("cve_tipo_entidad_origen", 5, 2),
    sl("cve_tipo_entidad_destino", 10, 2),
    sl("cve_entidad_destino", 12, 3),
    sl("num_consecutivo_dia", 23, 3),
    *_trailer_block("06", 26, "_er"),
    *_trailer_block("07", 92, "_er"),
    *_trailer_block("08", 158, "_er"),
    sl("num_sumarios_fec_pago", 224, 7),
    *_diagnostics(),
]

BATCH_TRAILER = [
    ctx("fec_transferencia", "fecha_carga"),
    sl("cve_entidad_origen", 7, 3),
    sl("cve_entidad_destino", 12, 3),
    RECORD_TYPE,
    sl("cve_identif_servicio", 1, 2),
    sl("cve_identif_operacion", 3, 2),
    sl("cve_tipo_entidad_origen", 5, 2),
    sl("cve_tipo_entidad_destino", 10, 2),
    sl("num_consecutivo_dia", 23, 3),
    *_trailer_block("06", 26, "", "tot_regs_06_lote"),
    *_trailer_block("07", 92, ""),
    *_trailer_block("08", 158, ""),
    sl("tot_registros", 224, 7),
    sl("tot_liquidaciones", 231, 7),
    sl("tot_tvs_sua", 238, 7),
    sl("tot_tvs_papel", 245, 7),
    sl("tot_encabezados_ent_receptoras", 252, 7),
    sl("num_sumarios_lote", 259, 7),
    *_diagnostics(),
]

WORKER_INCIDENT_COLUMNS = [
    "cve_nss",
    "cve_reg_patronal",
    "cve_tipo_movimiento_incidencia",
    "fec_movimiento_incidencia",
    "fec_transferencia",
    "cve_entidad_origen",
    "num_folio_sua",
    "num_consecutivo",
    "num_consecutivo_dia",
    "cve_tipo_registro",
    "cve_folio_incapacidad",
    "num_dias_incidencia",
    "imp_sal_dia_int",
    "cve_resultado_operacion",
    "cve_diagnostico_1",
    "cve_diagnostico_2",
    "cve_diagnostico_3",
    "fec_pago",
    "cve_patron",
    "cve_modalidad",
    "dig_verificador",
    "tipo_orig",
]

# How each record table is keyed to its payment line: where the employer key
# comes from ("clean" or "raw" (1,11)) and where the folio comes from ("own"
# (31,6) or the inherited context folio).
PAYMENT_JOIN = {
    "employer_header": ("clean", "own"),
    "worker_detail": ("raw", "context"),
    "worker_incident": ("clean", "context"),
    "employer_summary": ("raw", "own"),
    "payment_validation": ("raw", "own"),
}

# Output tables: record types they decode and their layouts. worker_incident is
# built from repeating slots rather than a flat layout.
TABLES = {
    "batch_header": (["00"], BATCH_HEADER),
    "bank_header": (["01"], BANK_HEADER),
    "employer_header": (["02"], EMPLOYER_HEADER),
    "worker_detail": (["03"], WORKER_DETAIL),
    "worker_incident": (["04"], None),
    "employer_summary": (["05"], EMPLOYER_SUMMARY),
    "payment_validation": (["06"], PAYMENT_VALIDATION),
    "payment": (["07", "08"], PAYMENT),
    "date_trailer": (["09"], DATE_TRAILER),
    "bank_trailer": (["10"], BANK_TRAILER),
    "batch_trailer": (["11"], BATCH_TRAILER),
}

LINEAGE = ["source_file", "fecha_carga", "fecha_proceso"]
