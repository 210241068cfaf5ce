"""Column names, limits and table schemas of the economic panel."""

from collections.abc import Iterable

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The 22 measures mapped to their CSV headers, grouped by parent sub-document.
SUB_DOCUMENTS = {
    "exchange_rates": {
        "ama_exchange_rate": "AMA exchange rate",
        "imf_based_exchange_rate": "IMF based exchange rate",
    },
    "demographics": {
        "population": "Population",
        "per_capita_gni": "Per capita GNI",
    },
    "economic_indicators": {
        "gdp": "Gross Domestic Product (GDP)",
        "gni_usd": "Gross National Income(GNI) in USD",
        "exports": "Exports of goods and services",
        "imports": "Imports of goods and services",
        "final_consumption_expenditure": "Final consumption expenditure",
        "government_consumption": "General government final consumption expenditure",
        "household_consumption": (
            "Household consumption expenditure (including Non-profit institutions serving households)"
        ),
        "gross_capital_formation": "Gross capital formation",
        "gross_fixed_capital_formation": (
            "Gross fixed capital formation (including Acquisitions less disposals of valuables)"
        ),
        "changes_in_inventories": "Changes in inventories",
    },
    "sector_breakdown": {
        "agriculture": "Agriculture, hunting, forestry, fishing (ISIC A-B)",
        "manufacturing": "Manufacturing (ISIC D)",
        "mining_manufacturing_utilities": "Mining, Manufacturing, Utilities (ISIC C-E)",
        "construction": "Construction (ISIC F)",
        "transport_storage_communication": "Transport, storage and communication (ISIC I)",
        "wholesale_retail": "Wholesale, retail trade, restaurants and hotels (ISIC G-H)",
        "other_activities": "Other Activities (ISIC J-P)",
        "total_value_added": "Total Value Added",
    },
}

# A row's identifying columns mapped to their CSV headers.
IDENTITY_HEADERS = {
    "country_id": "CountryID",
    "country_name": "Country",
    "currency": "Currency",
    "year": "Year",
}

# The nine measures returned by reads, mapped to their field names in JSON records and saved models.
FLAT_MEASURES = {
    "population": "Population",
    "per_capita_gni": "Per_capita_GNI",
    "gdp": "GDP",
    "gni_usd": "GNI_USD",
    "exports": "Exports",
    "imports": "Imports",
    "final_consumption_expenditure": "Final_consumption_expenditure",
    "ama_exchange_rate": "AMA_exchange_rate",
    "imf_exchange_rate": "IMF_exchange_rate",
}

MEASURE_PARENTS = {
    measure: parent
    for parent, measures in SUB_DOCUMENTS.items()
    for measure in measures
}
CSV_HEADERS = IDENTITY_HEADERS | {
    name: SUB_DOCUMENTS[parent][name] for name, parent in MEASURE_PARENTS.items()
}

MEASURES = tuple(MEASURE_PARENTS)
RATES = tuple(SUB_DOCUMENTS["exchange_rates"])
INDICATORS = tuple(name for name in MEASURES if name not in RATES)
PATCHABLE_MEASURES = MEASURES[: MEASURES.index("gross_fixed_capital_formation") + 1]

# The IMF rate has different field names in the stores and in requests.
STORED_IMF_RATE = "imf_based_exchange_rate"
REQUEST_IMF_RATE = "imf_exchange_rate"
REQUEST_MEASURES = tuple(
    REQUEST_IMF_RATE if name == STORED_IMF_RATE else name for name in MEASURES
)

FACT_KEY = ("country_id", "year")
REQUIRED_COLUMNS = ("country_id", "country_name", "year")
MAX_NAME_LENGTH = 100
MAX_CURRENCY_LENGTH = 50
DEFAULT_CURRENCY = "US Dollar"

# Default parameters for the standard reports of both stores.
REPORT_YEAR = 2021
RECENT_YEARS = (2015, 2021)
DEFAULT_TOP_K = 10


def _struct(**field_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


def _measure_types(measures: Iterable[str]) -> dict[str, DataType]:
    return {
        name: LongType() if name == "population" else DoubleType() for name in measures
    }


def _change_log_schema(**key_fields: DataType) -> StructType:
    return _struct(
        seq=LongType(),
        sent_at=TimestampType(),
        op=StringType(),
        **key_fields,
        country_name=StringType(),
        currency=StringType(),
        year=IntegerType(),
        **dict.fromkeys(REQUEST_MEASURES, DoubleType()),
    )


_COUNTRY_FIELDS = {
    "country_id": LongType(),
    "country_name": StringType(),
    "currency": StringType(),
}
_FACT_FIELDS = {"id": LongType(), "country_id": LongType(), "year": IntegerType()}

WIDE_PANEL = _struct(
    row_id=LongType(), **_COUNTRY_FIELDS, year=IntegerType(), **_measure_types(MEASURES)
)
COUNTRIES = _struct(**_COUNTRY_FIELDS)
EXCHANGE_RATES = _struct(**_FACT_FIELDS, **_measure_types(RATES))
ECONOMIC_INDICATORS = _struct(**_FACT_FIELDS, **_measure_types(INDICATORS))
ECONOMIC_RECORDS = _struct(
    _id=StringType(),
    **_COUNTRY_FIELDS,
    year=IntegerType(),
    **{
        parent: _struct(**_measure_types(measures))
        for parent, measures in SUB_DOCUMENTS.items()
    },
    trade=_struct(ama_exchange_rate=DoubleType(), imf_exchange_rate=DoubleType()),
)
RECORD_CHANGES = _change_log_schema(record_id=LongType())
DOCUMENT_CHANGES = _change_log_schema(document_id=StringType())
