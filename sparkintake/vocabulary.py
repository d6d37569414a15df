"""Constants and column lists shared by the intake tables."""

FEED_KEY = ["client", "file_type"]

# Upload statuses, in lifecycle order.
NOT_STARTED = "NaoIniciado"
QUEUED = "NaFila"
VALIDATING = "Homologando"
LOADING = "Processando"
DONE = "Concluido"
FAILED = "Erro"

# Names of the built-in cell validation rules.
REQUIRED_RULE = "IsNull"
TYPE_RULE = "IsTipo"
DOMAIN_RULE = "ValoresIn"
TAX_ID_RULE = "IsCNPJCliente"

# Parameters of the type rule. The text type is followed by its maximum length.
INTEGER_TYPE = "Inteiro"
DECIMAL_TYPE = "Float"
DATE_TYPE = "Data;dd/MM/yyyy"
TIMESTAMP_TYPE = "Data;yyyy-MM-dd HH:mm:ss"
TEXT_TYPE = "Texto"

# Names of the rule rows that hold feed-level settings.
ENCODING_SETTING = "IsEncoding"
UNUSED_SETTING = "IsEncode"
HEADER_SETTING = "IsHeader"
KEY_SETTING = "IsChaveMD5"
MANDATORY_SETTING = "ColunasObrigatoriasTabela"
SETTINGS = (
    ENCODING_SETTING,
    UNUSED_SETTING,
    HEADER_SETTING,
    KEY_SETTING,
    MANDATORY_SETTING,
)

# The view that stored transforms select from, its line number column, and the helper columns that are not loaded.
TRANSFORM_VIEW_NAME = "viewdelta"
TRANSFORM_LINE_COLUMN = "Linha"
TRANSFORM_HELPER_COLUMNS = ("Linha", "linha_")

STAGING_SUFFIX = "diaria"

ASCII = "ascii"
UTF_8 = "utf-8"
WINDOWS_1252 = "windows-1252"

# A slot is a positional feed column, named _cN where N is its zero-based index.
SLOT_PATTERN = "_c(0|[1-9][0-9]{0,8})"

# Billing feed columns, in positional order.
BILLING_COLUMNS = (
    "invoice_no",
    "series",
    "item_no",
    "issue_date",
    "delivery_date",
    "posted_at",
    "operation",
    "order_no",
    "branch_code",
    "seller_code",
    "customer_code",
    "customer_name",
    "tax_id",
    "city",
    "state_code",
    "postal_code",
    "channel",
    "product_code",
    "product_name",
    "barcode",
    "unit",
    "quantity",
    "unit_price",
    "discount",
    "tax_amount",
    "amount",
    "weight_kg",
    "payment_terms",
    "remarks",
    "person_type",
)

# Columns that uniquely identify an invoice line in the final table.
UPSERT_KEY = ["client", "invoice_no", "item_no"]
