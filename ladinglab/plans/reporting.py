"""Write the KPI report (chart data and summary) and the exploratory data profile."""

from pyspark.sql import DataFrame, SparkSession

from ladinglab.functions.expressions import literal
from ladinglab.operators import distributions, kpis, profiling, reports
from ladinglab.operators.reshaping import union_all
from ladinglab.plans import tables
from ladinglab.sources.scratch import releasing_steps
from ladinglab.sources.warehouse import Warehouse

# Columns whose distribution is plotted, mapped to whether they use a log scale.
DISTRIBUTION_COLUMNS = {"actual_lead_time_days": False, "unit_price": True}


def summarize_views(spark: SparkSession, database: str) -> DataFrame:
    """Build the executive summary from the views published in `database`."""

    def read_view(name: str) -> DataFrame:
        return spark.table(f"{database}.{name}")

    return reports.kpi_summary(
        kpis.headline(read_view(tables.FACTS)),
        read_view("vw_otd_by_country"),
        read_view("vw_freight_efficiency_by_mode"),
        reports.top_vendors(read_view("vw_vendor_scorecard"), 1),
        reports.top_late_drivers(read_view("vw_late_shipment_drivers"), 1),
    )


def write_kpi_report(warehouse: Warehouse) -> DataFrame:
    """Write the data for each KPI chart from the session's views and return the summary."""
    read_view = warehouse.spark.table
    charts = warehouse.replace_all(
        {
            "kpi_headline": kpis.headline(read_view(tables.FACTS)),
            "kpi_country_rates": reports.country_otd_vs_average(
                read_view("vw_otd_by_country")
            ),
            "kpi_mode_rankings": reports.mode_rankings(
                read_view("vw_otd_by_shipment_mode"),
                read_view("vw_freight_efficiency_by_mode"),
            ),
            "kpi_top_vendors": reports.top_vendors(read_view("vw_vendor_scorecard")),
            "kpi_monthly_trend": read_view("vw_monthly_trend"),
            "kpi_spend_shares": reports.spend_share(
                read_view("vw_spend_by_product_country")
            ),
            "kpi_top_late_drivers": reports.top_late_drivers(
                read_view("vw_late_shipment_drivers")
            ),
            "kpi_quantity_tiers": reports.quantity_tier_bands(
                read_view("vw_quantity_vs_price")
            ),
        }
    )
    # Derive the remaining outputs from the chart tables to avoid rescanning the fact table.
    freight_by_mode = (
        charts["kpi_mode_rankings"]
        .filter("metric = 'avg_freight_pct_of_value'")
        .withColumnRenamed("value", "avg_freight_pct_of_value")
    )
    summary = reports.kpi_summary(
        charts["kpi_headline"],
        charts["kpi_country_rates"],
        freight_by_mode,
        charts["kpi_top_vendors"],
        charts["kpi_top_late_drivers"],
    )
    quadrants = reports.vendor_cost_vs_reliability(charts["kpi_top_vendors"])
    written_tables = warehouse.replace_all(
        {"kpi_vendor_quadrants": quadrants, tables.KPI_SUMMARY: summary}
    )
    return written_tables[tables.KPI_SUMMARY]


def density_curves(facts: DataFrame) -> DataFrame:
    """Return the density curves for lead time and unit price, identified by `series`."""
    return union_all(
        distributions.density_curve(facts, column, log=log_scale).selectExpr(
            f"{literal(column)} AS series", "*"
        )
        for column, log_scale in DISTRIBUTION_COLUMNS.items()
    )


@releasing_steps()
def write_exploration_report(facts: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write the full profile of the fact table and return one row per statistic."""
    profile_tables = warehouse.replace_all(
        {
            "profile_quartiles": profiling.column_quartiles(facts),
            "profile_columns": profiling.table_profile(facts),
            "profile_correlations": profiling.correlation_matrix(facts),
            "profile_categories": profiling.category_counts(facts),
            "profile_lead_time_histogram": distributions.histogram(
                facts, "actual_lead_time_days"
            ),
            "profile_unit_price_histogram": distributions.histogram(
                facts, "unit_price", log=True
            ),
            "profile_density_curves": density_curves(facts),
        }
    )
    profile = profile_tables["profile_columns"]
    quartiles = profile_tables["profile_quartiles"]
    correlations = profile_tables["profile_correlations"]

    def unpivot_stats(wide_df: DataFrame) -> DataFrame:
        return wide_df.unpivot("column_name", None, "statistic", "value")

    shape = profile.filter("position = 1").selectExpr(
        "'table' AS column_name", "row_count", "column_count"
    )
    sections = {
        "shape": unpivot_stats(shape),
        "missing": unpivot_stats(profiling.missing_summary(profile)),
        "describe": unpivot_stats(
            profiling.describe_numeric(facts, quartiles=quartiles)
        ),
        "outliers": unpivot_stats(profiling.iqr_outliers(facts, quartiles=quartiles)),
        "categories": profile_tables["profile_categories"].drop("rank"),
        "correlation": correlations,
        "strongest": profiling.strongest_correlations(correlations).drop("rank"),
    }
    report = union_all(
        stats.toDF("subject", "statistic", "value").selectExpr(
            f"{literal(section)} AS section",
            "subject",
            "statistic",
            "double(value) AS value",
        )
        for section, stats in sections.items()
    )
    return warehouse.replace("exploration_report", report)
