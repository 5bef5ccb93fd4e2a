"""Every field of every record table, from lines whose fields all hold values of their own."""

import datetime as dt
import random
import re
from decimal import Decimal

import pytest

from tessera.operators.reconcile import WORKER_CORE, WORKER_RETIREMENT
from tessera.plans.decode import LINEAGE, prepare
from tessera.plans.queries import worker_paid_totals_of

# Fields of each record in the order they stand on a line, as name:width. "width.scale" is an amount with implied
# decimals, "d" a date of eight digits, "b" an amount in three base-62 digits, and "_" is not read.
ENDS = "cve_resultado_operacion:2 cve_diagnostico_1:3 cve_diagnostico_2:3 cve_diagnostico_3:3"
SENDER = """cve_identif_servicio:2 cve_identif_operacion:2 cve_tipo_entidad_origen:2 cve_entidad_origen:3
    cve_tipo_entidad_destino:2 cve_entidad_destino:3"""
EMPLOYER = "cve_reg_patronal:11 rfc_patron:13 num_periodo_pago:6"


def trailer_blocks(suffix, first_count=None):
    return " ".join(
        f"{first_count if first_count and block == '06' else f'tot_regs_{block}{suffix}'}:10 "
        + " ".join(f"tot_{kind}_regs_{block}{suffix}:14.2" for kind in ("4seg_imss", "rcv", "vivienda", "acv"))
        for block in ("06", "07", "08")
    )


LINES = {
    "batch_header": ("00", f"{SENDER} fec_transferencia:d num_consecutivo_dia:3 cve_modalidad_recepcion:2"),
    "bank_header": (
        "01",
        f"{SENDER} fec_transferencia:d num_consecutivo_dia:3 cve_modalidad_recepcion:2 cve_identif_version_pagos_pat:3",
    ),
    "employer_header": (
        "02",
        f"""{EMPLOYER} num_folio_sua:6 des_razon_social:50 dom_calle_colonia:40 dom_poblacion_mpio_delegacion:40
        cve_entidad_federativa:2 cve_codigo_postal:5 dom_telefono:15 imp_prima_riesgo_trabajo:7.5
        fec_prima_riesgo_trabajo:6 des_actividad_economica:40 cve_delegacion:2 cve_subdelegacion:2
        cve_area_geografica_cnsm:1 por_aport_infonavit:2.1 ind_conv_reembolso_subsidios:1 cve_tipo_cotizacion:1
        num_tdias_cot_per_sin_incidenc:7 num_trabajadores_cotizantes:9 cve_tipo_documento:2 num_credito:9""",
    ),
    "worker_detail": (
        "03",
        f"""{EMPLOYER} cve_nss:11 rfc_trabajador:13 cve_curp:18 num_cred_infonavit:10 fec_ini_dcto_cred_infonavit:d
        num_mov_periodo:2 nom_trabajador:50 imp_ult_sal_dia_int_periodo:7.2 tip_trabajador:1
        cve_jornada_semana_reducida:1 num_dias_cotizados_mes:2 num_dias_incapacidad_mes:2 num_dias_ausentismo_mes:2
        imp_cuota_fija_eym:7.2 imp_cuota_excedente_eym:7.2 imp_prest_dinero_eym:7.2 imp_gastos_medicos_pensionados:7.2
        imp_riesgos_trabajo:7.2 imp_invalidez_vida:7.2 imp_guarderias_prest_sociales:7.2 imp_act_recargos_4seg_imss:7.2
        num_dias_cotizados_bim:2 num_dias_incapacidad_bim:2 num_dias_ausentismo_bim:2 imp_retiro:7.2
        imp_act_recargos_retiro:7.2 imp_ces_vej_pat:7.2 imp_ces_vej_obr:7.2 imp_act_recargos_ces_vej:7.2
        imp_aport_voluntarias:7.2 imp_aport_patronal_infonavit:7.2 imp_amort_cred_infonavit:7.2 imp_cuota_excedente:b
        imp_prest_dinero:b imp_gastos_medicos_pen_cod:b imp_invalidez_vida_cod:b imp_ces_vej:b cve_municipio:3
        cve_des_aport_vivienda:2 imp_taport_pat_infonavit_se:7.2 imp_tamort_cred_infonavit_se:7.2
        cve_diagnostico_confronta:2""",
    ),
    "employer_summary": (
        "05",
        f"""{EMPLOYER} num_folio_sua:6 tasa_act_empleada:10.6 tasa_recargos_empleada:10.6 imp_cuota_fija_eym:9.2
        imp_cuota_excedente_eym:9.2 imp_prest_dinero_eym:9.2 imp_gastos_medicos_pensionados:9.2 imp_riesgos_trabajo:9.2
        imp_invalidez_vida:9.2 imp_guarderia_prest_sociales:9.2 imp_stot_4seg_imss:11.2 imp_act_4seg_imss:9.2
        imp_recargos_4seg_imss:9.2 imp_retiro:9.2 imp_ces_vej:9.2 imp_stot_retiro_ces_vej:11.2
        imp_act_retiro_ces_vej:9.2 imp_rec_retiro_ces_vej:9.2 imp_aport_voluntarias:11.2 imp_aport_patr_infonavit_ci:9.2
        imp_aport_patr_infonavit_ac:9.2 imp_amort_cred_infonavit:9.2 imp_ac_appat_am_crd_infonavit:9.2
        imp_rec_appat_am_crd_infonavit:9.2 imp_aport_complementarias:9.2""",
    ),
    "payment_validation": (
        "06",
        f"""{EMPLOYER} num_folio_sua:6 suma_tasas_recargos_act:10.6 tamano_archivo:10 fec_limite_pago:d num_discos:2
        version_sua:4 imp_tdep_cta_imss_cuatro:12.2 imp_tdep_cta_imss_rcv:12.2 imp_tdep_cta_infonavit_ap_pat:12.2
        imp_tdep_cta_infonavit_am_cred:12.2 ref_checksum_sua:19 imp_cuota_fija:9.2 imp_cuota_excedente_patronal:9.2
        imp_cuota_excedente_obrero:9.2 imp_prest_dinero_patronal:9.2 imp_prest_dinero_obrero:9.2
        imp_gastos_med_pensionados_pat:9.2 imp_gastos_med_pensionados_obr:9.2 imp_riesgos_de_trabajo:9.2
        imp_inv_vida_patronal:9.2 imp_inv_vida_obrero:9.2 imp_guarderias_prest_sociales:9.2 fac_reversion_cf:3
        fac_reversion_exc_patronal:3 fac_reversion_exc_obrero:3 fac_reversion_pd_patronal:3 fac_reversion_pd_obrero:3
        fac_reversion_gmp_patronal:3 fac_reversion_gmp_obrero:3 fac_reversion_rt:3 fac_reversion_iv_patronal:3
        fac_reversion_iv_obrero:3 fac_reversion_gps:3 fac_ausentismo:3.2""",
    ),
    "payment": (
        "07",
        """id_serv:2 pla_suc:8 reg_patron:11 inf_pat:1 fol_sua:6 per_pago:6 fec_pago:d fec_val_rcv:d fec_val_imss:d
        imp_imss:12.2 imp_rcv:12.2 imp_apo_pat:12.2 imp_amor_info:12.2""",
    ),
    "date_trailer": (
        "09",
        f"{SENDER} _:8 fec_pago:d fec_val_rcv:d fec_val_4seg_imss_acv_vivienda:d {trailer_blocks('_fec_pago')}",
    ),
    "bank_trailer": ("10", f"{SENDER} _:8 num_consecutivo_dia:3 {trailer_blocks('_er')} num_sumarios_fec_pago:7"),
    "batch_trailer": (
        "11",
        f"""{SENDER} _:8 num_consecutivo_dia:3 {trailer_blocks('', 'tot_regs_06_lote')} tot_registros:7
        tot_liquidaciones:7 tot_tvs_sua:7 tot_tvs_papel:7 tot_encabezados_ent_receptoras:7 num_sumarios_lote:7""",
    ),
}
SLOT = "cve_nss:11 cve_tipo_movimiento_incidencia:2 fec_movimiento_incidencia:d cve_folio_incapacidad:8 num_dias_incidencia:2 imp_sal_dia_int:7.2"
FILES = ["PAGOS202401020001.csv", "PAGOS202401020002.csv", "PAGOS202401020003.csv"]


def written(fields, chance, fixed):
    """The text of some fields with random values, and what each should be read as."""
    text, values = "", {}
    for name, kind in (f.split(":") for f in fields.split()):
        if kind == "d":
            day = dt.date(2024, 1, 1) + dt.timedelta(chance.randrange(3000))
            raw, value = day.strftime("%Y%m%d"), day
        else:
            width = 3 if kind == "b" else int(kind.split(".")[0])
            raw = value = fixed.get(name) or "".join(chance.choices("123456789", k=width))
            if kind == "b":
                value = Decimal(sum(int(digit) * 62**power for power, digit in enumerate(reversed(raw)))).scaleb(-2)
            elif "." in kind:
                value = Decimal(raw).scaleb(-int(kind.split(".")[1]))
        text += raw
        values[name] = value
    values.pop("_", None)
    return text, values


def made_up_file(name):
    """Lines of a small made-up feed and the rows of every table that they should give."""
    chance = random.Random(name)
    key, folio = ("".join(chance.choices("123456789", k=k)) for k in (11, 6))
    fixed = {"cve_reg_patronal": key, "reg_patron": key, "num_folio_sua": folio, "fol_sua": folio}
    lines, own = [], {}
    for table, (record_type, fields) in LINES.items():
        ends = "res_oper:2 diag_1:3 diag_2:3 diag_3:3" if table == "payment" else ENDS
        text, values = written(fields, chance, fixed)
        end, more = written(ends, chance, fixed)
        lines.append((record_type, text.ljust(337) + end))
        own[table] = [values | more]
    slots = [written(SLOT, chance, {}) for _ in range(7)]
    end, more = written(ENDS, chance, {})
    lines.append(("04", (key + "".join(text for text, _ in slots)).ljust(337) + end))
    own["worker_incident"] = [{"cve_reg_patronal": key} | values | more for _, values in slots]

    header, bank, paid = own["batch_header"][0], own["bank_header"][0], own["payment"][0]
    inherited = {
        "fec_transferencia": header["fec_transferencia"], "fec_tran": header["fec_transferencia"],
        "num_consecutivo_dia": header["num_consecutivo_dia"], "cons_dia": header["num_consecutivo_dia"],
        "cve_entidad_origen": bank["cve_entidad_origen"], "num_folio_sua": folio, "fec_pago": paid["fec_pago"],
        "cve_patron": key[:8], "cve_modalidad": key[8:10], "dig_verificador": key[10:], "tipo_orig": 1,
        "imp_multa_imss": 0, "imp_act_multa_imss": 0, "imp_multa_rcv": 0, "imp_act_multa_rcv": 0,
    }
    types = {table: record_type for table, (record_type, _) in LINES.items()} | {"worker_incident": "04"}
    want = {
        table: [inherited | {"cve_tipo_registro": types[table], "tipo_registro": types[table]} | row for row in rows]
        for table, rows in own.items()
    }
    return [(name, i, f"{i}^{kind}^{text}") for i, (kind, text) in enumerate(sorted(lines), 1)], want


@pytest.fixture(scope="module")
def feeds():
    return {name: made_up_file(name) for name in FILES}


@pytest.fixture(scope="module")
def decoded(spark, feeds):
    rows = [line for lines, _ in feeds.values() for line in lines]
    landing = spark.createDataFrame(rows, "source_file string, line_no long, line string")
    return prepare(landing, dt.datetime(2024, 5, 1))


@pytest.mark.parametrize("table", [*LINES, "worker_incident"])
def test_every_field_is_read_from_its_place(decoded, feeds, table):
    rows = [r.asDict() for r in decoded.table(table).collect()]
    numbers = sorted((r["source_file"], r.pop("num_consecutivo")) for r in rows if "num_consecutivo" in r)
    if table == "worker_incident":
        assert numbers == [(name, n) for name in FILES for n in range(1, 8)]
    columns = sorted(set(rows[0]) - set(LINEAGE))
    got = sorted((r["source_file"], *(r[c] for c in columns)) for r in rows)
    want = sorted((name, *(row[c] for c in columns)) for name, (_, tables) in feeds.items() for row in tables[table])
    for one, other in zip(got, want, strict=True):
        assert dict(zip(["source_file", *columns], one)) == dict(zip(["source_file", *columns], other))


def test_workers_are_totalled_without_shuffling_their_lines_to_the_payments(spark, decoded, feeds):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        totals = worker_paid_totals_of(decoded)
        plan = totals._jdf.queryExecution().executedPlan().toString()
        got = {r.source_file: (r.paid_workers, r.core, r.retirement) for r in totals.collect()}
    finally:
        spark.conf.set(threshold, before)
    workers = {name: tables["worker_detail"][0] for name, (_, tables) in feeds.items()}
    assert got == {name: (1, sum(row[c] for c in WORKER_CORE), sum(row[c] for c in WORKER_RETIREMENT)) for name, row in workers.items()}
    shuffled = re.findall(r"Exchange hashpartitioning\(source_file[^,]*, employer_key.*\n.*?Project \[(.*)\]", plan)
    assert len(shuffled) == 2 and not any(re.search(r"(^|, )payload#\d+(,|$)", columns) for columns in shuffled)
