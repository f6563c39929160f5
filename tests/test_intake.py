"""Record intake: completeness, typed positive integers and run logs."""

from __future__ import annotations

import pytest
from sqlcheck import assert_same_rows

from tessera.functions.values import positive_whole, strict_decimal, strict_long
from tessera.operators.quality import cleaning_audit, drop_incomplete, filter_positive_ints
from tessera.plans import intake


def test_hand_worked_completeness(spark):
    df = spark.createDataFrame(
        [(1, 22, 3500), (2, None, 1500), (3, 25, 7500), (4, 37, None), (5, 98, 9500)],
        "id INT, idade INT, renda INT")
    assert [r.id for r in drop_incomplete(df, ["idade", "renda"]).orderBy("id").collect()] == [1, 3, 5]
    assert drop_incomplete(df, ["idade", "renda"], enabled=False).count() == 5
    audit = cleaning_audit(df, ["idade", "renda"]).first()
    assert (audit.recebidos, audit.removidos, audit.mantidos) == (5, 2, 3)


def test_positive_integers(spark):
    # Made-up intake texts, including the forms that must be rejected.
    texts = ["30", "desconhecido", "0", "-1000", "30.5", " 41", "true", "", None, "007", "1e4", "3.500"]
    df = spark.createDataFrame([(i, t, "4500") for i, t in enumerate(texts)], "id INT, idade STRING, renda STRING")
    kept = {r.id: r.idade for r in filter_positive_ints(df, ["idade", "renda"]).collect()}
    assert kept == {0: 30, 9: 7}


@pytest.mark.parametrize("query, sql", [
    (intake.drop_incomplete_records, intake.DROP_INCOMPLETE_SQL),
    (intake.record_cleaning_audit, intake.CLEANING_AUDIT_SQL),
    (intake.positive_integer_records, intake.POSITIVE_INTEGERS_SQL),
    (intake.intake_cleaning_run, intake.INTAKE_RUN_SQL),
])
def test_matches_sql(spark, sf001, query, sql):
    assert_same_rows(query(spark, sf001), sql, sf001)


def test_promotion_gate_decides_on_measured_accuracy(spark, sf001):
    strict = intake.model_promotion_gate(spark, sf001, minimo=0.999).first()
    lenient = intake.model_promotion_gate(spark, sf001, minimo=0.5).first()
    assert strict.valor == lenient.valor and 0 <= strict.valor <= 1
    assert strict.decisao == "reprovado" and lenient.decisao == "aprovado"
    dirty = intake.model_promotion_gate(spark, sf001, limpar=False).first()
    assert dirty.status_dados == "sujos" and dirty.removidos == 0


def test_digits_before_a_line_break_are_not_a_number(spark):
    # Made-up field with a line break at its end.
    df = spark.createDataFrame([("41\n",), ("41",)], "x STRING")
    row = df.select(positive_whole("x"), strict_long("x"), strict_decimal("x")).collect()
    assert list(row[0]) == [None] * 3 and None not in row[1]
