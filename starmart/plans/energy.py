"""Business definitions for the electricity warehouse: sources, bands, thresholds and names."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col

from starmart.functions.bands import Bands
from starmart.operators.scd2 import Scd2Spec

RENEWABLE = "Renewable"
FOSSIL = "Fossil"
LOW_CARBON = "Low Carbon"


class Source(NamedTuple):
    """An energy source, and the extract's column for its share of a country's electricity."""

    key: int
    code: str
    name: str
    group: str
    share_column: str

    @property
    def value_column(self) -> str:
        """The extract's column for this source's generation in TWh."""
        return f"{self.code}_electricity"


# The nine modeled sources in key order. One share column name is irregular, so all are explicit.
SOURCES = (
    Source(1, "solar", "Solar", RENEWABLE, "solar_share_elec"),
    Source(2, "wind", "Wind", RENEWABLE, "wind_share_elec"),
    Source(3, "hydro", "Hydro", RENEWABLE, "hydro_share_elec"),
    Source(4, "biofuel", "Biofuel", RENEWABLE, "biofuel_share_elec"),
    Source(
        5,
        "other_renewable",
        "Other renewable",
        RENEWABLE,
        "other_renewables_share_elec",
    ),
    Source(6, "coal", "Coal", FOSSIL, "coal_share_elec"),
    Source(7, "gas", "Gas", FOSSIL, "gas_share_elec"),
    Source(8, "oil", "Oil", FOSSIL, "oil_share_elec"),
    Source(9, "nuclear", "Nuclear", LOW_CARBON, "nuclear_share_elec"),
)

# Strings that represent a missing value in the extract.
MISSING_TOKENS = ("", "NA", "NaN", "nan")

# Bands for population (in persons) and GDP per capita, with their published labels.
POPULATION_BANDS = Bands(
    edges=(1e6, 1e7, 1e8),
    labels=(
        "Até 1 milhão",
        "1 a 10 milhões",
        "10 a 100 milhões",
        "Acima de 100 milhões",
    ),
    upper_inclusive=True,
)
INCOME_BANDS = Bands(
    edges=(5000, 20000), labels=("Baixo", "Médio", "Alto"), upper_inclusive=False
)

NUMBER_COLUMNS = (
    "population",
    "gdp",
    *(
        column
        for source in SOURCES
        for column in (source.value_column, source.share_column)
    ),
)
EXTRACT_COLUMNS = ("country", "iso_code", "year", *NUMBER_COLUMNS)

# History is keyed by name and code, since neither identifies a country alone. Reports group by
# name only, so a country whose code changes still appears as one row.
COUNTRY_COLUMNS = ("country_name", "iso_code")
COUNTRY_YEAR_COLUMNS = (*COUNTRY_COLUMNS, "year")
COUNTRY_SCD2_SPEC = Scd2Spec(
    key="country_key",
    entity=COUNTRY_COLUMNS,
    tracked=("population_band", "gdp_per_capita_band"),
    period="year",
    start="start_year",
    end="end_year",
)

FACT_KEYS = ("date_key", "country_key", "source_key")
FACT_MEASURES = ("electricity_twh", "electricity_share_pct", "population", "gdp")

# A revision restates one fact. The latest by REVISION_ORDER wins, regardless of arrival order.
FACT_NATURAL_KEY = (*COUNTRY_YEAR_COLUMNS, "source_code")
REVISION_ORDER = ("revised_at", "revision_id")

# Report defaults: the focus country, and the share at which a source counts as adopted.
FOCUS_COUNTRY = "Brazil"
ADOPTION_THRESHOLD_PCT = 1.0

# Jobs take the load time as an argument so reruns are deterministic. It also sets the current year.
DEFAULT_LOAD_TIME = datetime(2027, 1, 1)


def is_renewable() -> Column:
    """Return whether a row's source belongs to the renewable group."""
    return col("source_group") == RENEWABLE
