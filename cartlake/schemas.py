"""The shop's declared schemas and domain constants. No job infers a schema from its input."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The tracker's event types for the three funnel steps, and the category that the model predicts.
VIEW = "visualizar_produto"
CART_ADD = "adicionar_ao_carrinho"
PURCHASE = "finalizar_compra"
ELECTRONICS = "Eletrônicos"

TEXT = StringType()
INT = IntegerType()
DOUBLE = DoubleType()
MONEY = DecimalType(18, 2)
TIMESTAMP = TimestampType()


def make_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema containing only the named fields."""
    return StructType([schema[name] for name in names])


def with_json_keys(schema: StructType, **keys: str) -> StructType:
    """Return a copy of the schema with each field's JSON key in its metadata, defaulting to the field name."""
    return StructType(
        [
            StructField(
                f.name, f.dataType, metadata={"json_key": keys.get(f.name, f.name)}
            )
            for f in schema
        ]
    )


def json_keys(schema: StructType) -> dict[str, str]:
    """Map each column name to its JSON key, which defaults to the column name."""
    return {field.name: field.metadata.get("json_key", field.name) for field in schema}


BRONZE_EVENTS = make_schema(
    event_id=TEXT, user_id=TEXT, event_type=TEXT, event_time=TEXT, payload=TEXT
)

RAW_EVENTS = StructType([*BRONZE_EVENTS, StructField("landed_at", TIMESTAMP)])

PAYLOAD = make_schema(
    product_id=TEXT,
    device=TEXT,
    os=TEXT,
    traffic_source=TEXT,
    age=INT,
    gender=TEXT,
    monthly_income_k=MONEY,
    region=TEXT,
    click_seconds=INT,
    support_chats=INT,
    active_coupons=INT,
    nps_score=INT,
    days_since_last_visit=INT,
)

# The same payload from a tracker that writes its keys in Portuguese.
PORTUGUESE_PAYLOAD = with_json_keys(
    PAYLOAD,
    product_id="id_produto",
    device="dispositivo",
    os="sistema_operacional",
    traffic_source="origem_trafego",
    age="idade",
    gender="genero",
    monthly_income_k="renda_mensal_estimada_k",
    region="regiao",
    click_seconds="tempo_clique_segundos",
    support_chats="interacoes_chat_suporte",
    active_coupons="cupons_ativos_conta",
    nps_score="score_satisfacao_nps",
    days_since_last_visit="dias_desde_ultima_visita",
)

JSON_EVENTS = make_schema(
    event_id=TEXT, user_id=TEXT, event_type=TEXT, event_time=TEXT, payload=PAYLOAD
)

LOG_EVENTS = make_schema(
    event_time=TIMESTAMP,
    event_type=TEXT,
    user_id=TEXT,
    product_id=TEXT,
    click_seconds=INT,
)

PRODUCTS = make_schema(product_id=TEXT, product_name=TEXT, category=TEXT, price=MONEY)

PRODUCT_UPDATES = StructType(
    [
        *make_schema(update_id=LongType(), batch_no=INT, updated_at=TIMESTAMP),
        *PRODUCTS,
        *make_schema(brand=TEXT),
    ]
)

FILE_LINES = make_schema(file_name=TEXT, line_no=LongType(), line_text=TEXT)

DAILY_FORECASTS = make_schema(
    location_code=TEXT,
    city_name=TEXT,
    forecast_date=DateType(),
    issued_at=TIMESTAMP,
    temp_max_f=DOUBLE,
    temp_min_f=DOUBLE,
    humidity_pct=INT,
    rain_in=DOUBLE,
    snow_in=DOUBLE,
    wind_mph=DOUBLE,
    has_rain=BooleanType(),
    outlook=TEXT,
)

# The payload fields that describe the shopper and the click. They are the model's only features.
ATTRIBUTES = [name for name in PAYLOAD.names if name != "product_id"]
TEXT_ATTRIBUTES = [name for name in ATTRIBUTES if PAYLOAD[name].dataType == TEXT]
NUMERIC_ATTRIBUTES = [name for name in ATTRIBUTES if name not in TEXT_ATTRIBUTES]

SILVER_COLUMNS = ["event_id", "user_id", "event_type", "event_time", *PAYLOAD.names]
