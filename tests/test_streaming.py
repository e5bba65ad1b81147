from carelake.operators.cleaning import clean_claim_lines, silver_view
from carelake.streaming.silver_stream import read_stream_output, run_silver_stream
from tests.helpers import CARRIER_COLUMNS, carrier_line, frame


def test_stream_equals_batch_across_batches_and_restart(spark, scratch):
    rows = [carrier_line(LINE_NUM=str(i)) for i in range(1, 7)]
    rows += [carrier_line(LINE_NUM="2"), carrier_line(LINE_NUM="3", BENE_ID="M5521"), carrier_line(CLM_PMT_AMT="x")]
    landing, silver, quarantine, ckpt = (f"{scratch}/{p}" for p in ("landing", "silver", "quarantine", "ckpt"))
    deliveries = [rows[:3], rows[3:6], rows[6:8], rows[8:]]
    schema = frame(spark, rows, CARRIER_COLUMNS).schema
    for i, part in enumerate(deliveries[:2]):
        frame(spark, part, CARRIER_COLUMNS).coalesce(1).write.parquet(f"{landing}/delivery={i}")
    run_silver_stream(spark, landing, schema, "carrier", silver, quarantine, ckpt, files_per_batch=1)
    for i, part in enumerate(deliveries[2:], start=2):
        frame(spark, part, CARRIER_COLUMNS).coalesce(1).write.parquet(f"{landing}/delivery={i}")
    run_silver_stream(spark, landing, schema, "carrier", silver, quarantine, ckpt)
    run_silver_stream(spark, landing, schema, "carrier", silver, quarantine, ckpt)
    got = silver_view(read_stream_output(spark, silver))
    expected = silver_view(clean_claim_lines(frame(spark, rows, CARRIER_COLUMNS), "carrier"))
    assert got.count() == 7
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    assert read_stream_output(spark, quarantine).count() == 1
