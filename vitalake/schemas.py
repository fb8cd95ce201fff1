"""Table schemas, key columns and indicator codes used by the jobs."""

from collections.abc import Iterable

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Year range covered by the silver and gold tables.
FIRST_YEAR = 2000
LAST_YEAR = 2018

# Cutoff for reports and model training; later years are held out for testing.
LAST_TRAINING_YEAR = 2016

INGESTION_DATE = "ingestion_date"

# Feed names.
HEALTH = "who"
ECONOMY = "wb"
OVERDOSE = "overdose"

# Cleaned column names of the health CSV feed, in file order.
HEALTH_COLUMNS = """
    gho_code gho_display gho_url
    gbdchildcauses_code gbdchildcauses_display gbdchildcauses_url
    publishstate_code publishstate_display publishstate_url
    year_code year_display year_url
    region_code startyear endyear region_display region_url
    worldbankincomegroup_code worldbankincomegroup_display worldbankincomegroup_url
    country_code country_display country_url
    agegroup_code agegroup_display agegroup_url
    sex_code sex_display sex_url
    ghecauses_code ghecauses_display ghecauses_url
    childcause_code childcause_display childcause_url
    display_value numeric low high stderr stddev comments
""".split()

# Cleaned column names of the economy CSV feed, in file order.
ECONOMY_COLUMNS = [
    "country_name",
    "country_iso3",
    "year",
    "indicator_name",
    "indicator_code",
    "value",
]

# Overdose document fields stored in bronze, in their source casing.
DOCUMENT_FIELDS = ["entityKey", "variables"]

# Maps each deaths column to its source overdose dataset.
DEATH_DATASETS = {
    "cocaine_deaths": "Cocaine use disorders",
    "illicit_drug_deaths": "Drug use disorders",
    "opioids_deaths": "Opioid use disorders",
    "alcohol_deaths": "Alcohol use disorders",
    "other_illicit_deaths": "Other drug use disorders",
    "amphetamine_deaths": "Amphetamine use disorders",
}
DEATH_COLUMNS = list(DEATH_DATASETS)

# Maps the ten indicators selected for gold to their columns in the all-indicators table.
# National income (WHS9_93) is selected but has no column in that table.
GOLD_INDICATORS = {
    "WHOSIS_000001": "life_expectancy",
    "WHOSIS_000004": "adult_mortality_rate",
    "WHS7_156": "health_expenditure",
    "WHS9_93": None,
    "NY.GDP.PCAP.CD": "gdp_capita",
    "BX.TRF.PWKR.CD.DT": "remittances",
    "EN.ATM.CO2E.LF.ZS": "emissions_fuel",
    "GFDD.OI.02": "bank_deposit",
    "HWF_0001": "medical_doctors",
    "SE.TER.GRAD.HL.ZS": "university_graduates",
}
GOLD_METRICS = [column for column in GOLD_INDICATORS.values() if column]
LIFE_EXPECTANCY = "WHOSIS_000001"
DOCTOR_DENSITY = "HWF_0001"

# Maps the same ten indicators to their columns in the gold health table.
GOLD_HEALTH_COLUMNS = {code: code.lower().replace(".", "_") for code in GOLD_INDICATORS}

INDICATOR_KEY = ["indicator", "country", "year"]
OVERDOSE_KEY = ["country_code", "year"]
COUNTRY_YEAR = ["country", "year"]


def fields(names: Iterable[str], data_type: DataType) -> list[StructField]:
    """Return a nullable field of the given type for each name."""
    return [StructField(name, data_type) for name in names]


def text_schema(names: Iterable[str]) -> StructType:
    """Build a schema of string columns with lowercase names."""
    return StructType(fields((name.lower() for name in names), StringType()))


def dated(schema: StructType) -> StructType:
    """Return a copy of the schema with the ingestion date column appended."""
    return StructType([*schema.fields, StructField(INGESTION_DATE, DateType())])


# Bronze schema for each feed, in merge order: later feeds take precedence on key conflicts.
FEED_SCHEMAS = {
    HEALTH: text_schema(HEALTH_COLUMNS),
    ECONOMY: text_schema(ECONOMY_COLUMNS),
    OVERDOSE: text_schema(DOCUMENT_FIELDS),
}
FEEDS = tuple(FEED_SCHEMAS)

LANDED_FILES_SCHEMA = (
    text_schema(["file_name"])
    .add("landed_at", TimestampNTZType())
    .add("content", StringType())
)

_YEAR_FIELDS = fields(["year"], IntegerType())
_COUNTRY_YEAR_FIELDS = fields(["country"], StringType()) + _YEAR_FIELDS
_DEATH_FIELDS = fields(DEATH_COLUMNS, FloatType())

INDICATORS_SCHEMA = StructType(
    fields(["indicator"], StringType())
    + _COUNTRY_YEAR_FIELDS
    + fields(["value"], FloatType())
)
DESCRIPTIONS_SCHEMA = text_schema(["indicator", "description"])
OVERDOSES_SCHEMA = StructType(
    fields(["country_name", "country_code"], StringType())
    + _YEAR_FIELDS
    + _DEATH_FIELDS
)
GOLD_HEALTH_SCHEMA = StructType(
    _COUNTRY_YEAR_FIELDS + fields(GOLD_HEALTH_COLUMNS.values(), DoubleType())
)
GOLD_ALL_SCHEMA = StructType(
    _COUNTRY_YEAR_FIELDS + fields(GOLD_METRICS, DoubleType()) + _DEATH_FIELDS
)
REVISION_ALERTS_SCHEMA = (
    dated(StructType(DESCRIPTIONS_SCHEMA.fields + _COUNTRY_YEAR_FIELDS))
    .add("new_value", FloatType())
    .add("stored_value", DoubleType())
)
