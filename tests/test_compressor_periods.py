"""Running periods of compressors: hand-worked days, plain SQL, and laws."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from sqlcheck import assert_same_rows

from tessera.plans import compressor_periods

READINGS = (
    "reading_id LONG, device_id LONG, ts TIMESTAMP, recebido_em TIMESTAMP, status_operacao INT, contagem_falhas_criticas INT"
)


def reading(number, device, day, hour, status, failures=0, received=20):
    at = datetime(2026, 5, day, hour)
    return number, device, at, datetime(2026, 5, received), status, failures


def periods(spark, rows):
    found = compressor_periods.running_periods(spark.createDataFrame(rows, READINGS))
    return [tuple(r) for r in found.orderBy("device_id", "periodo").collect()]


def test_hand_worked_periods(spark):
    # Made-up readings: a run over midnight, a day without change, a re-sent reading and one device with a single reading.
    rows = [
        reading(1, 1, 1, 8, 2, 1), reading(2, 1, 1, 9, 7), reading(3, 1, 1, 11, 0),
        reading(4, 1, 2, 1, None, 2), reading(5, 1, 3, 1, 0), reading(6, 1, 3, 4, 14), reading(7, 1, 5, 4, 2, 3),
        reading(3, 1, 1, 11, 0, received=21), reading(8, 2, 1, 8, 0),
    ]
    at = lambda day, hour: datetime(2026, 5, day, hour)
    expected = [
        (1, 1, "rodando", at(1, 8), at(1, 11), 3.0, 2, 1),
        (1, 2, "parado", at(1, 11), at(3, 4), 41.0, 3, 2),
        (1, 3, "rodando", at(3, 4), at(5, 4), 48.0, 2, 3),
        (2, 1, "parado", at(1, 8), at(1, 8), 0.0, 1, 0),
    ]
    assert periods(spark, rows) == expected
    assert periods(spark, rows[::-1]) == expected
    assert periods(spark, []) == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    found = compressor_periods.compressor_running_periods(spark, base)
    assert_same_rows(found, compressor_periods.RUNNING_PERIODS_SQL, base)
    per_device = found.groupBy("device_id").agg(
        F.sum("horas").alias("horas"), ((F.unix_micros(F.max("fim")) - F.unix_micros(F.min("inicio"))) / 3.6e9).alias("total"))
    assert all(abs(r.horas - r.total) < 1e-6 for r in per_device.collect())
