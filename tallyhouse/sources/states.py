"""Reference data for the states whose files are loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.model import STATES
from tallyhouse.session import create_local_dataframe

MAX_STATES = 10_000

# Postal codes and names of the 50 US states and the District of Columbia, sorted by name.
US_STATES = {
    "AL": "Alabama",
    "AK": "Alaska",
    "AZ": "Arizona",
    "AR": "Arkansas",
    "CA": "California",
    "CO": "Colorado",
    "CT": "Connecticut",
    "DE": "Delaware",
    "DC": "District of Columbia",
    "FL": "Florida",
    "GA": "Georgia",
    "HI": "Hawaii",
    "ID": "Idaho",
    "IL": "Illinois",
    "IN": "Indiana",
    "IA": "Iowa",
    "KS": "Kansas",
    "KY": "Kentucky",
    "LA": "Louisiana",
    "ME": "Maine",
    "MD": "Maryland",
    "MA": "Massachusetts",
    "MI": "Michigan",
    "MN": "Minnesota",
    "MS": "Mississippi",
    "MO": "Missouri",
    "MT": "Montana",
    "NE": "Nebraska",
    "NV": "Nevada",
    "NH": "New Hampshire",
    "NJ": "New Jersey",
    "NM": "New Mexico",
    "NY": "New York",
    "NC": "North Carolina",
    "ND": "North Dakota",
    "OH": "Ohio",
    "OK": "Oklahoma",
    "OR": "Oregon",
    "PA": "Pennsylvania",
    "RI": "Rhode Island",
    "SC": "South Carolina",
    "SD": "South Dakota",
    "TN": "Tennessee",
    "TX": "Texas",
    "UT": "Utah",
    "VT": "Vermont",
    "VA": "Virginia",
    "WA": "Washington",
    "WV": "West Virginia",
    "WI": "Wisconsin",
    "WY": "Wyoming",
}


def us_states(spark: SparkSession) -> DataFrame:
    """Return the default state list for a load."""
    return create_local_dataframe(spark, list(US_STATES.items()), STATES.schema)


def collect_state_codes(states_df: DataFrame) -> list[str]:
    """Collect the state codes in sorted order. Each maps to one file, so at most ``MAX_STATES`` are allowed."""
    codes = sorted(
        row.state_code for row in states_df.select("state_code").take(MAX_STATES + 1)
    )
    if len(codes) > MAX_STATES:
        raise ValueError(f"a state list may have at most {MAX_STATES} rows")
    return codes
