"""Record layouts: positions inside the payload, distinct names, and the published column counts."""

import pytest

from tessera.operators.layout import check_layout
from tessera.plans.decode import output_columns
from tessera.plans.feed_layout import TABLES

# Column count of each table including source_file, fecha_carga and fecha_proceso.
COLUMN_COUNTS = {
    "batch_header": 17, "bank_header": 18, "employer_header": 39, "worker_detail": 62, "worker_incident": 25,
    "employer_summary": 48, "payment_validation": 53, "payment": 27, "date_trailer": 34, "bank_trailer": 32,
    "batch_trailer": 37,
}


@pytest.mark.parametrize("name", sorted(TABLES))
def test_layout_is_sound(name):
    layout = TABLES[name][1]
    if layout is not None:
        assert check_layout(layout) == []
    assert len(output_columns(name)) == COLUMN_COUNTS[name]


def test_slices_do_not_overlap():
    for name, (_, layout) in TABLES.items():
        if layout is None:
            continue
        spans = sorted((f.pos, f.pos + f.length - 1, f.name) for f in layout if f.kind == "slice")
        key_parts = {"cve_patron", "cve_modalidad", "dig_verificador"}
        spans = [s for s in spans if s[2] not in key_parts]
        for (a0, a1, an), (b0, b1, bn) in zip(spans, spans[1:]):
            assert a1 < b0 or an == bn, (name, an, bn)
