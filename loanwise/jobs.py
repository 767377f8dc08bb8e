"""Job entry points: each reads the lending tables under ``base_dir`` and
returns its result as a DataFrame.

``base_dir`` holds one parquet table per name (customers, loan, repayments,
model_score, model_score_rejections, loan_feed). Jobs that write working
tables, bundles or stream checkpoints put them in a fresh folder under the
session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanwise.operators import audit, bands, book, metrics
from loanwise.operators import quarantine as qu
from loanwise.operators import dataset as ds
from loanwise.operators import feed
from loanwise.operators import features as fe
from loanwise.operators import model as mo
from loanwise.operators import validation as va
from loanwise.operators.calibration import calibrate_scores as calibrated_scores
from loanwise.operators.drift import feature_drift as drift_of
from loanwise.operators.explanation import explain_predictions as explained
from loanwise.operators.fairness import audit_fairness as fairness_of
from loanwise.operators.hindsight import dataset_at_scoring as history_of_scores
from loanwise.plans import backtest, comparison, export, hindcast, scoring, status, training
from loanwise.plans.loading import LoanBook
from loanwise.session import new_workspace
from loanwise.sources.bundle import BundleRegistry, load_bundle
from loanwise.sources.store import ScoreStore
from loanwise.sources.tables import LendingTables
from loanwise.streaming import ingest
from loanwise.streaming import scoring as feed_scoring
from loanwise.streaming.service import ScoringService

AS_OF = fe.DEFAULT_AS_OF


def _tables(spark: SparkSession, base_dir: str) -> LendingTables:
    return LendingTables.from_dir(spark, base_dir)


def _model_dataset(t: LendingTables) -> DataFrame:
    return ds.model_dataset(t.customers(), t.loan(), t.repayments())


def _engineered(t: LendingTables, as_of: dt.date = AS_OF) -> DataFrame:
    return fe.engineered_features(_model_dataset(t), as_of=as_of)


def _pending(t: LendingTables) -> DataFrame:
    return ds.pending_dataset(t.customers(), t.loan(), t.repayments(), t.model_score())


def _pending_engineered(t: LendingTables, as_of: dt.date = AS_OF) -> DataFrame:
    return fe.engineered_features(_pending(t), as_of=as_of)


# -- dataset ---------------------------------------------------------------

def model_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    return _model_dataset(_tables(spark, base_dir))


def repayment_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return ds.repayment_rollup(_tables(spark, base_dir).repayments())


def loans_without_repayments(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return ds.loans_without_repayments(t.customers(), t.loan(), t.repayments())


def orphan_loans(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return ds.orphan_loans(t.customers(), t.loan())


def pending_loans(spark: SparkSession, base_dir: str) -> DataFrame:
    return _pending(_tables(spark, base_dir))


def vintage_default_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return status.vintage_default_rates(t.customers(), t.loan())


def check_table_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return status.table_counts(t.customers(), t.loan(), t.repayments(), _model_dataset(t))


# -- features and validation -------------------------------------------------

def engineered_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return _engineered(_tables(spark, base_dir))


def rule_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    return va.rule_failures(_engineered(_tables(spark, base_dir)), with_target=True)


def validate_training_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    _, rejected = va.validate(_engineered(_tables(spark, base_dir)), with_target=True)
    return rejected.select("loan_id", "customer_id", va.REASONS)


def valid_training_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    valid, _ = va.validate(_engineered(_tables(spark, base_dir)), with_target=True)
    return valid


def validate_scoring_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    _, rejected = va.validate(_pending_engineered(_tables(spark, base_dir)), with_target=False)
    return rejected.select("loan_id", "customer_id", va.REASONS)


def training_validation_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    flagged = va.with_reasons(_engineered(_tables(spark, base_dir)), with_target=True)
    return va.validation_summary(flagged)


def scoring_validation_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    flagged = va.with_reasons(_pending_engineered(_tables(spark, base_dir)), with_target=False)
    return va.validation_summary(flagged)


def inspect_training_data(spark: SparkSession, base_dir: str) -> DataFrame:
    flagged = va.with_reasons(_engineered(_tables(spark, base_dir)), with_target=True)
    return status.inspect_validation(flagged)


# -- backtests of stored scores -----------------------------------------------

def _backtest_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return metrics.backtest_rows(t.model_score(), t.loan())


def backtest_roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.roc_auc(_backtest_rows(spark, base_dir), backtest.GROUP)


def backtest_average_precision(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.average_precision(_backtest_rows(spark, base_dir), backtest.GROUP)


def backtest_brier_score(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.brier_score(_backtest_rows(spark, base_dir), backtest.GROUP)


def backtest_threshold_metrics(spark: SparkSession, base_dir: str, threshold: float = 0.5) -> DataFrame:
    return metrics.threshold_metrics(_backtest_rows(spark, base_dir), backtest.GROUP, threshold)


def backtest_classification_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.classification_report(_backtest_rows(spark, base_dir), backtest.GROUP, 0.5)


def backtest_threshold_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.threshold_sweep(_backtest_rows(spark, base_dir), backtest.GROUP)


def backtest_best_threshold(spark: SparkSession, base_dir: str) -> DataFrame:
    sweep = metrics.threshold_sweep(_backtest_rows(spark, base_dir), backtest.GROUP)
    return metrics.best_threshold(sweep, backtest.GROUP)


def backtest_band_summary(spark: SparkSession, base_dir: str,
                          cuts=bands.DEFAULT_CUTS) -> DataFrame:
    return backtest.band_summary(_backtest_rows(spark, base_dir), cuts)


def backtest_evaluation(spark: SparkSession, base_dir: str) -> DataFrame:
    return backtest.evaluation(_backtest_rows(spark, base_dir))


def stored_band_default_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return bands.stored_band_default_rates(_backtest_rows(spark, base_dir))


def assign_risk_bands(spark: SparkSession, base_dir: str, cuts=bands.DEFAULT_CUTS) -> DataFrame:
    return bands.assign_risk_bands(_tables(spark, base_dir).model_score(), cuts)


def stored_band_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    return bands.stored_band_mismatches(_tables(spark, base_dir).model_score())


def approx_roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    return backtest.approx_roc_auc(_backtest_rows(spark, base_dir))


def approx_score_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return backtest.approx_score_quantiles(_backtest_rows(spark, base_dir))


def score_calibration_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return backtest.calibration_by_month(t.model_score(), t.loan())


def quartile_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    return bands.quartile_bands(_backtest_rows(spark, base_dir), backtest.GROUP)


def band_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    return bands.band_candidates(_backtest_rows(spark, base_dir), backtest.GROUP)


def calibrate_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    return bands.calibrate_bands(_backtest_rows(spark, base_dir), backtest.GROUP)


def dataset_at_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored scores with the repayment history known at the time, for backtests without hindsight."""
    t = _tables(spark, base_dir)
    return history_of_scores(t.customers(), t.loan(), t.repayments(), t.model_score())


def feature_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each model feature of the pending loans has moved from the loans already scored."""
    t = _tables(spark, base_dir)
    valid, _ = va.validate(_engineered(t), with_target=False)
    scored = t.model_score().select("loan_id").distinct().withColumn("scored", F.lit(True))
    return drift_of(valid.join(scored, "loan_id", "left"), F.coalesce("scored", F.lit(False)))


def calibrate_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The default rate that each stored score stands for, per model version."""
    t = _tables(spark, base_dir)
    return calibrated_scores(t.model_score(), t.loan())


def audit_fairness(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often stored scores flag borrowers by gender, marital status and age, and how often wrongly."""
    t = _tables(spark, base_dir)
    return fairness_of(t.model_score(), t.loan(), t.customers(), AS_OF)


# -- the loan book ------------------------------------------------------------------

def expected_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outstanding principal of active loans and what is likely to be lost of it, by type and risk band."""
    t = _tables(spark, base_dir)
    return book.expected_loss(t.loan(), t.repayments(), t.model_score())


def repayment_lateness_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the share of late instalments develops with age, for the loans of each quarter."""
    t = _tables(spark, base_dir)
    return book.lateness_trend(t.repayments(), t.loan(), AS_OF)


def portfolio_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Principal lent, repaid and outstanding, month by month and by loan type."""
    t = _tables(spark, base_dir)
    return book.portfolio_trend(t.loan(), t.repayments(), AS_OF)


def reconcile_instalments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing, surplus and misplaced instalments of every loan."""
    t = _tables(spark, base_dir)
    return book.reconcile_instalments(t.loan(), t.repayments(), AS_OF)


# -- model -----------------------------------------------------------------------

def _valid_rows(t: LendingTables) -> DataFrame:
    valid, _ = va.validate(_engineered(t), with_target=True)
    return valid


def _pending_valid(t: LendingTables, as_of: dt.date = AS_OF) -> DataFrame:
    valid, _ = va.validate(_pending_engineered(t, as_of), with_target=False)
    return valid


def validation_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    return mo.validation_plan(_valid_rows(_tables(spark, base_dir)))


def class_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    return mo.class_weights(_valid_rows(_tables(spark, base_dir)))


def standard_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    return mo.standard_scale(_valid_rows(_tables(spark, base_dir)))


def one_hot_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    return mo.one_hot_levels(_valid_rows(_tables(spark, base_dir)))


def stratified_folds(spark: SparkSession, base_dir: str) -> DataFrame:
    valid = _valid_rows(_tables(spark, base_dir))
    k, _ = mo.plan_folds(*mo.class_counts(valid))
    return mo.stratified_folds(valid, k)


def logistic_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    valid = _valid_rows(_tables(spark, base_dir)).persist()
    return mo.model_terms(spark, mo.fit_default_model(valid))


def out_of_fold_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    valid = _valid_rows(_tables(spark, base_dir)).persist()
    k, _ = mo.plan_folds(*mo.class_counts(valid))
    if k == 0:
        return spark.createDataFrame([], "loan_id bigint, default_flag int, fold int, prob_default double")
    return mo.out_of_fold_predict(valid, mo.stratified_folds(valid, k), k)


def compare_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """The logistic model and boosted trees on the same held-out rows, with the one to train marked."""
    return comparison.compare_models(_valid_rows(_tables(spark, base_dir)))


def predict_default(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    model = mo.fit_default_model(_valid_rows(t).persist())
    return mo.predict(model, _pending_valid(t), ["loan_id", "customer_id"])


def explain_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each feature does to the default probability of every pending loan."""
    t = _tables(spark, base_dir)
    train = _valid_rows(t).persist()
    return explained(mo.fit_default_model(train), train, _pending_valid(t))


def out_of_time_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """How models fitted on earlier loans would have ranked the loans of each year."""
    return hindcast.out_of_time_backtest(_valid_rows(_tables(spark, base_dir)))


def _train(spark: SparkSession, base_dir: str) -> training.TrainingResult:
    t = _tables(spark, base_dir)
    return training.train_default_model(spark, _model_dataset(t), new_workspace(spark, "training"),
                                        as_of=AS_OF)


def train_default_model(spark: SparkSession, base_dir: str) -> DataFrame:
    return _train(spark, base_dir).report_frame(spark)


def training_risk_band_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return _train(spark, base_dir).band_summary


def training_classification_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return _train(spark, base_dir).classification_report


def model_bundle_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    result = _train(spark, base_dir)
    bundle = load_bundle(spark, result.bundle_path)
    low, medium, high = bundle.cuts
    scored = mo.predict(bundle.model, _pending_valid(t), ["loan_id"])
    return scored.select("loan_id", "prob_default",
                         F.lit(bundle.model_version).alias("model_version"),
                         F.lit(low).alias("low_max"), F.lit(medium).alias("medium_max"),
                         F.lit(high).alias("high_max"))


# -- scoring, quarantine, export, audit --------------------------------------

NOW = dt.datetime(2026, 1, 1, 0, 0, 0)


def _store(spark: SparkSession, t: LendingTables, purpose: str) -> ScoreStore:
    return ScoreStore(spark, new_workspace(spark, purpose), t.model_score(),
                      t.model_score_rejections())


def _pending_rejected(t: LendingTables) -> DataFrame:
    _, rejected = va.validate(_pending_engineered(t), with_target=False)
    return rejected


def rejection_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return qu.rejection_records(_pending_rejected(_tables(spark, base_dir)), qu.SCORE_ONCE)


def upsert_rejections(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    store = _store(spark, t, "quarantine")
    merged = qu.upsert_rejections(store.quarantine(),
                                  qu.rejection_records(_pending_rejected(t), qu.SCORE_ONCE), NOW)
    store.publish_quarantine(merged)
    return store.quarantine()


def refresh_scoring_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return scoring.refresh_scoring_quarantine(t, _store(spark, t, "quarantine"), NOW, as_of=AS_OF)


def stranded_rejections(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return qu.stranded_rejections(t.model_score(), t.model_score_rejections())


def score_pending_once(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    workspace = new_workspace(spark, "scoring")
    training.train_default_model(spark, _model_dataset(t), workspace, as_of=AS_OF)
    store = ScoreStore(spark, f"{workspace}/store", t.model_score(), t.model_score_rejections())
    result = scoring.score_pending_once(spark, t, store, BundleRegistry(spark, workspace), NOW,
                                        as_of=AS_OF)
    return result.scores


def rescore_book(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score all scored loans with a newly trained model, and write how many move between risk bands."""
    t = _tables(spark, base_dir)
    workspace = new_workspace(spark, "rescoring")
    trained = training.train_default_model(spark, _model_dataset(t), workspace, as_of=AS_OF)
    rescored = hindcast.rescore_book(load_bundle(spark, trained.bundle_path), _model_dataset(t), t.model_score(), AS_OF)
    rescored.write.parquet(f"{workspace}/rescored")
    rescored = spark.read.parquet(f"{workspace}/rescored")
    hindcast.band_migration(rescored).write.parquet(f"{workspace}/band_migration")
    return rescored


def scoring_backlog(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    dataset = _model_dataset(t)
    scores = t.model_score()
    flagged = va.with_reasons(_pending_engineered(t), with_target=False)
    return status.one_row_counts(
        view_loans=dataset,
        scored_view_loans=ds.scored_loans(dataset, scores),
        pending_loans=_pending(t),
        pending_valid=flagged.filter(F.size(va.REASONS) == 0),
        pending_rejected=flagged.filter(F.size(va.REASONS) > 0),
        quarantine_rows=t.model_score_rejections(),
        stranded_rows=qu.stranded_rejections(scores, t.model_score_rejections()),
        orphan_loans=ds.orphan_loans(t.customers(), t.loan()))


def export_scored_loans(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    out = export.scored_loan_export(t.customers(), t.loan(), t.model_score())
    export.write_export(spark, out, new_workspace(spark, "export"))
    return out


def audit_constraints(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return audit.audit_constraints({name: t.read(name) for name in (
        "customers", "loan", "repayments", "model_score", "model_score_rejections")})


# -- raw loan feed ---------------------------------------------------------------

def _feed_path(base_dir: str) -> str:
    """The feed table for a stream, be it one file or a folder of part files.

    A streaming source takes a single file only by way of a pattern, so the
    last letter of the name is written as one."""
    return f"{base_dir.rstrip('/')}/loan_feed.parque[t]"


def conform_loan_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed.conform_loan_feed(_tables(spark, base_dir).loan_feed())


def load_loan_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The loan table after the whole feed is loaded."""
    t = _tables(spark, base_dir)
    book = LoanBook(spark, new_workspace(spark, "loan-book"), t.loan())
    book.load(t.loan_feed())
    return book.loans()


def duplicate_loan_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed.duplicate_loan_ids(feed.conform_loan_feed(_tables(spark, base_dir).loan_feed()))


def ingest_loan_feed_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    workspace = new_workspace(spark, "feed-ingest")
    query = ingest.start_feed_ingest(spark, _feed_path(base_dir), f"{workspace}/landed",
                                     f"{workspace}/checkpoint")
    query.awaitTermination()
    return ingest.read_landed(spark, f"{workspace}/landed")


def score_loan_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    workspace = new_workspace(spark, "feed-scoring")
    training.train_default_model(spark, _model_dataset(t), workspace, as_of=AS_OF)
    ctx = feed_scoring.FeedScoring(
        spark, t, ScoreStore(spark, f"{workspace}/store", t.model_score(), t.model_score_rejections()),
        BundleRegistry(spark, workspace), f"{workspace}/stream", as_of=AS_OF)
    query = feed_scoring.start_feed_scoring(ctx, _feed_path(base_dir), f"{workspace}/checkpoint",
                                            now=NOW)
    query.awaitTermination()
    return ctx.stream_scores()


def run_scoring_service(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score the loan table and the whole feed with one service, and report what became of each loan."""
    t = _tables(spark, base_dir)
    workspace = new_workspace(spark, "scoring-service")
    training.train_default_model(spark, _model_dataset(t), workspace, as_of=AS_OF)
    store = ScoreStore(spark, f"{workspace}/store", t.model_score(), t.model_score_rejections())
    service = ScoringService(spark, t, store, BundleRegistry(spark, workspace), f"{workspace}/service", as_of=AS_OF)
    service.run_to_end(_feed_path(base_dir), f"{workspace}/checkpoint", now=NOW)
    return service.outcomes()


def stream_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return feed_scoring.feed_quarantine(t.loan_feed(), t.customers(), t.repayments(),
                                        t.model_score(), AS_OF)
