"""Schema definitions for the input tables and the model point table."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
PACKED_DATE = IntegerType()

# Decimal types for stored amounts, row-level calculations and aggregated totals.
MONEY = DecimalType(18, 2)
UNITS = DecimalType(18, 5)
POINT_MONEY = DecimalType(22, 2)
POINT_UNITS = DecimalType(22, 5)
TOTAL_MONEY = DecimalType(38, 2)
TOTAL_UNITS = DecimalType(38, 5)


def columns(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def concat_schemas(*schemas: StructType) -> StructType:
    """Concatenate the fields of the given schemas into one schema."""
    return StructType([field for schema in schemas for field in schema])


COMPONENTS_SCHEMA = columns(
    polno=LONG,
    packcode=TEXT,
    plan=TEXT,
    partner=TEXT,
    ppstat=TEXT,
    mode=TEXT,
    sex=TEXT,
    op=MONEY,
    ehp=MONEY,
    eop=MONEY,
    sub_risk=INT,
    init_sa=MONEY,
    cur_sa=MONEY,
    doi=PACKED_DATE,
    dob1=PACKED_DATE,
    iss_dte=PACKED_DATE,
    eff_dte=PACKED_DATE,
    key_dte=PACKED_DATE,
    next_due=PACKED_DATE,
    exp_dte=PACKED_DATE,
    term=INT,
    term2=INT,
    ure_tt_unt=UNITS,
    ure_tt_uv=UNITS,
    ure_coi=MONEY,
    att_age=INT,
    branchcode=TEXT,
)

PACKED_DATE_COLUMNS = (
    "doi",
    "dob1",
    "iss_dte",
    "eff_dte",
    "key_dte",
    "next_due",
    "exp_dte",
)

SNAPSHOTS_SCHEMA = concat_schemas(COMPONENTS_SCHEMA, columns(val_month=INT))

AMENDMENTS_SCHEMA = concat_schemas(
    columns(
        row_id=LONG,
        amend_no=LONG,
        change_kind=TEXT,
        amended_at=TimestampNTZType(),
        sent_at=TimestampNTZType(),
    ),
    COMPONENTS_SCHEMA,
)

EXTRACT_LINES_SCHEMA = columns(file_name=TEXT, line_no=INT, line_text=TEXT)

MORTGAGE_POINTS_SCHEMA = columns(
    cert_no=LONG,
    val_month=INT,
    mas_pol=LONG,
    spcode=LONG,
    age_at_entry=INT,
    sex=INT,
    entry_year=INT,
    entry_month=INT,
    pol_term_y=INT,
    loan_int_pc=MONEY,
    init_sa=MONEY,
    sum_assured=MONEY,
    annual_prem=MONEY,
)

DISTRIBUTORS_SCHEMA = columns(partner=TEXT, dist=LONG)

CHANNELS_SCHEMA = columns(dist=LONG, spcode=LONG)

PRODUCT_MODELS_SCHEMA = columns(
    packcode=TEXT,
    product=TEXT,
    dist=LONG,
    prod_name=TEXT,
    prod_name_repriced=TEXT,
    pol_term=INT,
    pol_trm_age_ind=INT,
    prm_term=INT,
    prm_trm_age_ind=INT,
)

VALUATION_DATE_SCHEMA = columns(end_date_e=DateType())

INPUT_SCHEMAS = {
    "policy_components": COMPONENTS_SCHEMA,
    "prior_components": SNAPSHOTS_SCHEMA,
    "policy_amendments": AMENDMENTS_SCHEMA,
    "extract_lines": EXTRACT_LINES_SCHEMA,
    "mortgage_points": MORTGAGE_POINTS_SCHEMA,
    "distributors": DISTRIBUTORS_SCHEMA,
    "channels": CHANNELS_SCHEMA,
    "product_models": PRODUCT_MODELS_SCHEMA,
    "valuation_date": VALUATION_DATE_SCHEMA,
}

# The schema expected by the projection system. Suffix _a marks a component's own amount and _c
# marks the amount from the savings component merged into it.
MODEL_POINTS_SCHEMA = columns(
    spcode=LONG,
    age_at_entry=INT,
    annual_prem_b=POINT_MONEY,
    annual_prem_xh=POINT_MONEY,
    annual_prem_xo=POINT_MONEY,
    annual_prem_xh_pc=INT,
    annual_prem_xo_pc=INT,
    annual_prem=POINT_MONEY,
    entry_day=INT,
    entry_month=INT,
    entry_year=INT,
    init_pols_if=INT,
    pol_term_y=INT,
    prem_paybl_y=INT,
    prem_freq=INT,
    sex=INT,
    sum_assured=POINT_MONEY,
    dist=LONG,
    product=TEXT,
    package_code=TEXT,
    re_ind=INT,
    rpr_reass_pc=DOUBLE,
    filename=TEXT,
    polno=LONG,
    loan_int_pc=INT,
    add_term_m=INT,
    gtd_min_db=INT,
    rpr_ridc=INT,
    res_code=TEXT,
    alloc_pc=INT,
    val_units=POINT_MONEY,
    csv_code=TEXT,
    init_sa=POINT_MONEY,
    no_unit=POINT_UNITS,
    policy_status=INT,
    acc_clm=INT,
    sa_basic=TOTAL_MONEY,
    channel_code=LONG,
    annual_prem_b_a=POINT_MONEY,
    annual_prem_b_c=POINT_MONEY,
    annual_prem_xh_a=POINT_MONEY,
    annual_prem_xh_c=POINT_MONEY,
    annual_prem_xo_a=POINT_MONEY,
    annual_prem_xo_c=POINT_MONEY,
    annual_prem_a=POINT_MONEY,
    annual_prem_c=POINT_MONEY,
    sum_assured_a=POINT_MONEY,
    sum_assured_c=POINT_MONEY,
    val_units_a=POINT_MONEY,
    val_units_c=POINT_MONEY,
    init_sa_a=POINT_MONEY,
    init_sa_c=POINT_MONEY,
    nb_ind=INT,
)
