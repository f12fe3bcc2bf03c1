"""Model releases: no outcome before its time, one production model, figures that follow from stored scores."""

import datetime as dt
import random

import pytest
from telcoforge.plans.releases import release_report, replay_releases

PANEL = (
    "number int, snapshot_date date, customer_id string, is_churn int, tenure_days int, usage_days bigint, avg_daily_data_mb double, "
    "arpu double, overdue_bills bigint, complaints bigint, drop_rate_avg double, touches bigint"
)


def plain_auc(pairs):
    churned, stayed = [s for y, s in pairs if y == 1], [s for y, s in pairs if y == 0]
    wins = sum((a > b) + (a == b) / 2 for a in churned for b in stayed)
    return wins / (len(churned) * len(stayed)) if churned and stayed else None


def made_up_panel(spark, last=7, only_stay_until=0):
    """Made-up customers: those with overdue bills mostly leave. The last snapshot has no outcomes yet."""
    rng, rows = random.Random(4), []
    for number in range(1, last + 1):
        for n in range(60):
            overdue = rng.randint(0, 3)
            churn = int(number > only_stay_until and rng.random() < overdue / 4)
            mb = None if n % 7 == 0 else rng.random() * 100
            rows.append((number, dt.date(2024, number, 1), f"C{n}", churn if number < last and n else None, 100 + n, 5, mb, 20.0, overdue, 0, 0.1, 1))
    return spark.createDataFrame(rows, PANEL)


def test_releases_follow_from_stored_scores(spark, tmp_path):
    panel = made_up_panel(spark)
    tables = replay_releases(panel, str(tmp_path))
    report = {r.snapshot_date.month: r for r in release_report(tables, panel).collect()}
    models = {m.number: m for m in tables.read("models").collect()}
    assert sorted(report) == sorted(models) == [4, 5, 6, 7] and report[4].promoted and report[4].production_roc_auc is None
    assert [m.status for m in models.values()].count("production") == 1
    outcome = {(r.number, r.customer_id): r.is_churn for r in panel.collect()}
    tests, log = tables.read("test_scores").collect(), tables.read("predictions").collect()
    production = None
    for k in (4, 5, 6, 7):
        of = {v: plain_auc([(r.is_churn, r.score) for r in tests if r.model_version == v and r.number == k - 1]) for v in (models[k].model_version, production)}
        assert report[k].roc_auc == pytest.approx(of[models[k].model_version]) and report[k].production_roc_auc == (production and pytest.approx(of[production]))
        assert report[k].promoted == (production is None or of[models[k].model_version] > of[production])
        production = models[k].model_version if report[k].promoted else production
        here = [r for r in log if r.number == k]
        assert {r.model_version for r in here} == {report[k].model_version} == {production} and report[k].scored == len(here) == 60
        realised = plain_auc([(outcome[k, r.customer_id], r.score) for r in here])
        assert report[k].realised_roc_auc == (realised and pytest.approx(realised))
    assert next(m for m in models.values() if m.status == "production").model_version == production


def test_a_later_snapshot_adds_a_release_and_changes_none(spark, tmp_path):
    panel = made_up_panel(spark)
    early = panel.where("number <= 5").selectExpr("* except (is_churn)", "if(number < 5, is_churn, null) as is_churn")
    before = {m.model_version: m.roc_auc for m in replay_releases(early, str(tmp_path / "a")).read("models").collect()}
    after = replay_releases(panel, str(tmp_path / "a"))
    assert after.number == 4 and before.items() <= {m.model_version: m.roc_auc for m in after.read("models").collect()}.items()


def test_training_rows_of_one_class_give_a_constant_score(spark, tmp_path):
    panel = made_up_panel(spark, last=5, only_stay_until=3)
    tables = replay_releases(panel, str(tmp_path))
    first, second = sorted(release_report(tables, panel).collect())
    # Nobody had left by the first test either, so it has no result; the first candidate is released all the same.
    assert first.promoted and first.roc_auc is None and second.production_roc_auc == 0.5
    assert {r.score for r in tables.read("predictions").where("number = 4").collect()} == {0.0}
    assert replay_releases(panel.where("false"), str(tmp_path / "none")).number == 0
