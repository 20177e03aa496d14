"""Layouts of the feed, the raw table and the staged filings.

The vendor feed is a comma separated file with one header line and 109
positional fields.  The raw table stores those fields under the feed's own
names (misspellings included) behind three load columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 109 feed fields in file order, with the vendor's spelling
# (`longtitude`, `document_umber_of_def`, a field named `count`).
FEED_FIELDS: tuple[str, ...] = (
    "ltv", "APN", "assessed_value", "Tax_Rate", "Land_Year", "land_value", "Improvement_Value",
    "Thomas_Guide", "Improve_Year", "improve_value", "Situs_House", "Situs_Fract", "Situs_Compass",
    "Situs_Street", "Situs_Unit", "Situs_City", "Situs_Zip", "Situs_Carrier_Route", "Mail_House",
    "Mail_Fract", "Mail_Compass", "Mail_Street", "Mail_Unit", "Mail_City", "Mail_Zip",
    "Mail_Carrier_Route", "Owner_First_Name", "Owner_Phone_Number", "Special_Name_Alias",
    "Legal_Description", "Owner_Second_Name", "Last_Transfer_Date", "tax_status", "year_sold_to_state",
    "zoning", "use_code", "interest_trans", "document_reason", "ownership_code", "exemption",
    "last_sale_key", "last_sale_amt", "last_sale_date", "sub", "design", "shape", "yr_built",
    "number_of_units", "bed", "bath", "sq_feet", "tract_number", "lot_size", "last_sale_doc_number",
    "last_sale_doc_file", "spare", "situs_street2", "situs_city2", "situs_zip2", "trustor_full_name",
    "trustor_first_name", "tor_mailing_st", "tor_mailing_city", "tor_mailing_zip", "trustee_name",
    "tee_st", "tee_suite", "tee_city_state", "tee_zip", "tee_contact", "tee_phone", "beneficiary_name",
    "ben_st", "ben_ste", "ben_city_state", "ben_zip", "ben_contact", "ben_phone", "document_type",
    "recording_date", "document_number", "tee_number", "tee_loan_number", "default_date", "amount",
    "as_of_date", "date_default_recorded", "document_umber_of_def", "loan_date", "loan_amt",
    "loan_doc_number", "sale_date", "sale_time", "min_bid", "sale_location", "sale_location_city",
    "dpd_number", "county", "last_updated", "new", "count", "rrec_date", "rdocument", "latitude",
    "longtitude", "dpd_number2", "flagged", "note", "marks",
)

# The feed fields typed as 64-bit floats; every other field is text.
FLOAT_FIELDS: tuple[str, ...] = (
    "ltv", "assessed_value", "land_value", "Improvement_Value", "improve_value", "last_sale_amt",
    "amount", "loan_amt", "min_bid", "latitude", "longtitude",
)

# Load columns that precede the feed fields in the raw table.
LOAD_COLUMNS: tuple[str, ...] = ("source_file", "file_line", "ingest_date")

# Feed file names: RETRAN_NODs_*.csv, as a rule with a date: RETRAN_NODs_<yyyy-MM-dd>.csv
FEED_FILE_PREFIX = "RETRAN_NODs_"
FEED_FILE_REGEX = r"^RETRAN_NODs_(\d{4}-\d{2}-\d{2})\.csv$"
FEED_FILE_GLOB = "RETRAN_NODs_*.csv"
FEED_NAME_REGEX = r"^RETRAN_NODs_.*\.csv$"


def feed_schema() -> T.StructType:
    """The 109 feed fields with their stored types."""
    return T.StructType(
        [T.StructField(n, T.DoubleType() if n in FLOAT_FIELDS else T.StringType(), True)
         for n in FEED_FIELDS]
    )


def feed_text_schema() -> T.StructType:
    """The 109 feed fields, all read as text before number checks."""
    return T.StructType([T.StructField(n, T.StringType(), True) for n in FEED_FIELDS])


def raw_schema() -> T.StructType:
    """The raw table: load columns, then the feed fields."""
    return T.StructType(
        [T.StructField("source_file", T.StringType(), False),
         T.StructField("file_line", T.IntegerType(), False),
         T.StructField("ingest_date", T.DateType(), False)]
        + list(feed_schema().fields)
    )


# Raw field -> staged column for the 25 fields the analysis keeps, in staged order.
RENAMES: tuple[tuple[str, str], ...] = (
    ("APN", "apn"),
    ("document_number", "document_number"),
    ("county", "county"),
    ("Situs_House", "property_house"),
    ("Situs_Street", "property_street"),
    ("Situs_City", "property_city"),
    ("Situs_Zip", "property_zip"),
    ("zoning", "zoning"),
    ("use_code", "use_code"),
    ("yr_built", "yr_built"),
    ("bed", "bedrooms"),
    ("bath", "bathrooms"),
    ("sq_feet", "sq_feet"),
    ("trustor_full_name", "owner_name"),
    ("ltv", "ltv"),
    ("loan_amt", "loan_amt"),
    ("min_bid", "min_bid"),
    ("assessed_value", "assessed_value"),
    ("beneficiary_name", "lender_name"),
    ("trustee_name", "trustee_name"),
    ("recording_date", "recording_date"),
    ("sale_date", "sale_date"),
    ("loan_date", "loan_date"),
    ("latitude", "latitude"),
    ("longtitude", "longitude"),
)

STAGED_SCHEMA_DDL = (
    "apn string, document_number string, county string, county_name string, "
    "property_house string, property_street string, property_city string, property_zip string, "
    "zoning string, use_code string, yr_built bigint, bedrooms bigint, bathrooms double, "
    "sq_feet bigint, owner_name string, ltv double, loan_amt double, min_bid double, "
    "assessed_value double, lender_name string, trustee_name string, recording_date date, "
    "sale_date date, loan_date date, latitude double, longitude double"
)

STAGED_COLUMNS: tuple[str, ...] = tuple(c.split()[0] for c in STAGED_SCHEMA_DDL.split(", "))
