"""Payment-delay forecast: held-out accuracy against the contract-terms guess."""

from __future__ import annotations

from pyspark.sql import functions as F

from cashtrail.operators.forecast import payment_history, predict_days
from cashtrail.plans import jobs
from cashtrail.plans.pipeline import pipeline_for


def test_held_out_accuracy_beats_terms(spark, sf_medium):
    p = pipeline_for(spark, sf_medium)
    orders = p.core("orders").select("order_id", "customer_id")
    history = payment_history(p.core("invoices"), p.core("payments"), p.order_dimensions(), orders,
                              p.params.payment_as_of)
    held = F.pmod(F.xxhash64("invoice_id"), F.lit(5)) == 0
    train, test = history.where(~held), history.where(held)
    predicted = predict_days(test, train).join(
        p.core("invoices").select("invoice_id", "invoice_date", "due_date"), "invoice_id")
    errors = predicted.agg(
        F.avg(F.abs(F.col("predicted_days") - F.col("days_to_pay"))).alias("model"),
        F.avg(F.abs(F.datediff("due_date", "invoice_date") - F.col("days_to_pay"))).alias("terms"),
        F.count(F.lit(1)).alias("n")).first()
    assert errors.n > 100
    assert errors.model <= errors.terms, errors


def test_forecast_covers_every_open_invoice(spark, sf_medium):
    out = jobs.payment_delay_forecast(spark, sf_medium)
    aging = jobs.overdue_balance_aging(spark, sf_medium).agg(F.sum("invoices")).first()[0]
    assert out.count() == aging
    assert out.where("predicted_days IS NULL OR days_until_payment < 0").count() == 0


def test_longer_histories_count_more(spark):
    """Made-up histories: the segment usually pays after 30 days, A and B after 60."""
    paid = [("A", 60)] + [("B", 60)] * 9 + [("C", 30)] * 20
    history = spark.createDataFrame([(c, "Standard", days) for c, days in paid], "customer_id string, segment string, days_to_pay int")
    targets = spark.createDataFrame([("A", "Standard"), ("B", "Standard"), ("new", "Standard"), ("new", None)],
                                    "customer_id string, segment string")
    got = {(r.customer_id, r.segment): (r.predicted_days, r.basis) for r in predict_days(targets, history).collect()}
    assert got == {("A", "Standard"): (38, "customer"), ("B", "Standard"): (53, "customer"),
                   ("new", "Standard"): (30, "segment"), ("new", None): (30, "all")}
