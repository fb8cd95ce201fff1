"""Model queries over an exported dataset. Models are saved to the cluster's shared directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col

from vitalake.analytics.cells import cells, select_indicator_cells
from vitalake.models import forecast, imputation, life_expectancy, linear, panel, peers
from vitalake.models.additive import AdditiveModel
from vitalake.schemas import DOCTOR_DENSITY, LIFE_EXPECTANCY
from vitalake.scratch import scratch_path
from vitalake.sources.datasets import read_silver, read_table


def forward_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five gold predictors of life expectancy chosen by forward selection, in selection order."""
    return linear.select_features_forward(read_table(spark, data_dir, "stored_gold"))


def life_expectancy_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict life expectancy after 2016 with a ridge model trained on earlier gold rows."""
    return linear.predict_later_years(
        read_table(spark, data_dir, "stored_gold"), scratch_path(spark, "ridge-model")
    )


def life_expectancy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a five-year walk-forward backtest of the ridge model with four regularisation strengths."""
    return linear.backtest(read_table(spark, data_dir, "stored_gold"))


def life_expectancy_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model on all silver indicators and overdose deaths, then predict life expectancy after 2016."""
    silver_dfs = read_silver(spark, data_dir)
    model_path = scratch_path(spark, "life-expectancy-model")
    life_expectancy.train(*silver_dfs).save(model_path)
    return life_expectancy.score(AdditiveModel.load(spark, model_path), *silver_dfs)


def life_expectancy_explained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the additive model's feature contributions, overall and where life expectancy declines."""
    silver_dfs = read_silver(spark, data_dir)
    return life_expectancy.explain(life_expectancy.train(*silver_dfs), *silver_dfs)


def drug_deaths_panel_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress life expectancy on each drug's deaths, controlling for country and year effects."""
    indicators_df, overdoses_df = read_silver(spark, data_dir)
    return panel.estimate_death_effects(
        overdoses_df,
        select_indicator_cells(indicators_df, LIFE_EXPECTANCY, "life_expectancy"),
    )


def doctors_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute doctor density for every country-year from its other indicators."""
    return imputation.impute(
        cells(read_table(spark, data_dir, "stored_indicators")), DOCTOR_DENSITY
    )


def opioid_deaths_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each country's opioid deaths for 2017 and 2018 from earlier years."""
    annual_deaths_df = (
        read_table(spark, data_dir, "stored_overdoses")
        .filter(col("opioids_deaths") != 0)
        .groupBy(col("country_code").alias("country"), "year")
        .agg(avg("opioids_deaths").alias("value"))
    )
    return forecast.forecast(annual_deaths_df).withColumnRenamed(
        "country", "country_code"
    )


def country_peer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster countries into five peer groups by their gold features."""
    return peers.cluster(read_table(spark, data_dir, "stored_gold"))
