"""The declared data model of the haulage company, as plain data.

Every job reads its rules from here: table schemas, primary keys, required
columns, text widths, code shapes, vocabularies and references between tables.
Keeping the model in one place lets the integrity checks be generic: a check is
a loop over this metadata that emits Column expressions.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, D, TS = StringType(), LongType(), DateType(), TimestampNTZType()

SCHEMAS: dict[str, StructType] = {
    "office": _schema(("office_id", S), ("floor_no", L), ("capacity", L)),
    "employee": _schema(("employee_id", S), ("first_name", S), ("last_name", S), ("birth_date", D)),
    "contract": _schema(
        ("contract_id", S), ("employee_id", S), ("term_years", DecimalType(10, 2)),
        ("contract_type", S), ("start_date", D),
    ),
    "payslip": _schema(
        ("pay_date", D), ("contract_id", S), ("amount", DecimalType(8, 2)), ("deductions", DecimalType(7, 2)),
    ),
    "clerk": _schema(("employee_id", S), ("office_id", S), ("badge", S), ("role", S)),
    "vehicle": _schema(
        ("plate", S), ("cost", L), ("payload", DecimalType(3, 0)), ("vehicle_class", S), ("make", S),
    ),
    "driver": _schema(("employee_id", S), ("licence", S), ("licence_no", S), ("plate", S)),
    "absence": _schema(
        ("start_date", D), ("employee_id", S), ("end_date", D), ("pay", L), ("leave_type", S),
    ),
    "attendance": _schema(
        ("work_date", D), ("employee_id", S), ("clock_in", S), ("clock_out", S), ("received_at", TS),
    ),
    "trip": _schema(
        ("departs_at", TS), ("driver_id", S), ("supplier_id", S), ("km", DecimalType(4, 0)),
        ("stops", L), ("hours", L),
    ),
    "shipment": _schema(
        ("tracking_id", S), ("departs_at", TS), ("driver_id", S), ("delivers_at", TS), ("consignee_id", S),
    ),
    "lot": _schema(("waybill", S), ("tracking_id", S), ("weight", S), ("goods", S), ("received_at", TS)),
    "maintenance": _schema(
        ("invoice_id", S), ("plate", S), ("workshop_id", S), ("cost", DecimalType(4, 0)), ("start_date", D),
        ("end_date", D),
    ),
    "consignee": _schema(("consignee_id", S), ("name", S), ("city", S), ("email", S)),
}

# Tables under the integrity checks, in dependency order: every parent comes before its children.
TABLE_ORDER = [
    "office", "employee", "vehicle", "contract", "payslip", "clerk", "driver",
    "absence", "attendance", "trip", "shipment", "lot",
]

PRIMARY_KEYS: dict[str, list[str]] = {
    "office": ["office_id"],
    "employee": ["employee_id"],
    "contract": ["contract_id"],
    "payslip": ["pay_date", "contract_id"],
    "clerk": ["employee_id"],
    "vehicle": ["plate"],
    "driver": ["employee_id"],
    "absence": ["start_date", "employee_id"],
    "attendance": ["work_date", "employee_id"],
    "trip": ["departs_at", "driver_id"],
    "shipment": ["tracking_id"],
    "lot": ["waybill"],
    "maintenance": ["invoice_id"],
    "consignee": ["consignee_id"],
}

# Columns that may be null (or empty); every other column is required.
OPTIONAL_COLUMNS: dict[str, set[str]] = {
    "contract": {"term_years"},
    "absence": {"pay", "leave_type"},
    "attendance": {"clock_in", "clock_out", "received_at"},
    "lot": {"goods", "received_at"},
}

# Declared text widths, in characters, by column name wherever the column appears.
TEXT_WIDTHS: dict[str, int] = {
    "employee_id": 16, "driver_id": 16,
    "first_name": 20, "last_name": 20, "vehicle_class": 20,
    "contract_id": 10, "licence_no": 10, "tracking_id": 10, "waybill": 10,
    "contract_type": 25,
    "office_id": 2,
    "badge": 5,
    "role": 30, "leave_type": 30, "goods": 30,
    "plate": 7,
    "make": 10,
    "licence": 3,
    "supplier_id": 11, "consignee_id": 11,
}

# Widths of the receiving companies' text, in the order in which they are judged.
CONSIGNEE_WIDTHS = {"consignee_id": 11, "name": 30, "city": 20, "email": 30}

# Tables whose text widths are checked (the clock and office tables hold no bounded text of their own).
WIDTH_TABLES = [
    "employee", "contract", "payslip", "clerk", "vehicle", "driver", "absence", "trip", "shipment", "lot",
]

# Whole-number digits allowed for money columns after rounding: (table, column) -> digits.
NUMBER_DIGITS: dict[tuple[str, str], int] = {
    ("payslip", "amount"): 4,
    ("payslip", "deductions"): 3,
}

# Code shapes: capitals A-Z and digits 0-9, matched over the whole value.
TAX_CODE = r"[A-Z]{6}[0-9]{2}[A-Z][0-9]{2}[A-Z][0-9]{3}[A-Z]"
PLATE = r"[A-Z]{2}[0-9]{3}[A-Z]{2}"
CONTRACT_CODE = r"[A-Z]{3}[0-9]{7}"
LICENCE_NUMBER = r"[A-Z]{2}[0-9]{7}[A-Z]"
WAYBILL = r"[A-Z]{4}[0-9]{6}"
# An e-mail starts with a word character and has an '@' before another one.
EMAIL_START = r"(?s)\A[A-Za-z0-9_].*@[A-Za-z0-9_]"

PATTERNS: dict[tuple[str, str], str] = {
    ("employee", "employee_id"): TAX_CODE,
    ("clerk", "employee_id"): TAX_CODE,
    ("contract", "employee_id"): TAX_CODE,
    ("driver", "employee_id"): TAX_CODE,
    ("attendance", "employee_id"): TAX_CODE,
    ("trip", "driver_id"): TAX_CODE,
    ("vehicle", "plate"): PLATE,
    ("driver", "plate"): PLATE,
    ("contract", "contract_id"): CONTRACT_CODE,
    ("payslip", "contract_id"): CONTRACT_CODE,
    ("driver", "licence_no"): LICENCE_NUMBER,
    ("lot", "waybill"): WAYBILL,
}

# Allowed values of the vocabulary columns.
VEHICLE_CLASSES = ["van", "rigid", "semi", "road_train"]
MAKES = ["Mercedes", "Iveco", "Scania", "Daf"]
ROLES = ["secretary", "manager", "analyst", "counsel", "director"]
LICENCES = ["B1", "C1", "C", "CE"]
CONTRACT_TYPES = ["permanent", "fixed_term", "part_time", "apprentice"]

# Payload fixed by vehicle class.
CLASS_PAYLOAD = {"van": 100, "rigid": 200, "semi": 450, "road_train": 700}

# Minimum monthly pay by clerk role; payees who are not clerks have NON_CLERK_FLOOR.
ROLE_PAY_FLOOR = {"secretary": 1200, "manager": 1300, "analyst": 1950, "counsel": 2300, "director": 3000}
NON_CLERK_FLOOR = 1200

# Licences in increasing order, and the lowest licence each vehicle class needs.
LICENCE_RANK = {"B1": 1, "C1": 2, "C": 3, "CE": 4}
CLASS_MIN_LICENCE = {"van": None, "rigid": "C1", "semi": "C", "road_train": "CE"}

# Trips are followed by this much rest before the driver is free again.
REST_HOURS = 8

# Contract starts and attendance days must fall strictly after this day.
DATE_FLOOR = "1990-01-01"
DATE_FLOOR_COLUMNS = [("contract", "start_date"), ("attendance", "work_date")]


class Reference:
    """A declared reference from child columns to the parent's columns."""

    def __init__(self, child: str, child_cols: list[str], parent: str, parent_cols: list[str]):
        self.child, self.child_cols = child, child_cols
        self.parent, self.parent_cols = parent, parent_cols

    @property
    def rule(self) -> str:
        return "foreign_key:" + ",".join(self.child_cols)


REFERENCES = [
    Reference("absence", ["employee_id"], "employee", ["employee_id"]),
    Reference("clerk", ["employee_id"], "employee", ["employee_id"]),
    Reference("contract", ["employee_id"], "employee", ["employee_id"]),
    Reference("driver", ["employee_id"], "employee", ["employee_id"]),
    Reference("clerk", ["office_id"], "office", ["office_id"]),
    Reference("payslip", ["contract_id"], "contract", ["contract_id"]),
    Reference("driver", ["plate"], "vehicle", ["plate"]),
    Reference("attendance", ["employee_id"], "clerk", ["employee_id"]),
    Reference("trip", ["driver_id"], "driver", ["employee_id"]),
    Reference("shipment", ["departs_at", "driver_id"], "trip", ["departs_at", "driver_id"]),
    Reference("lot", ["tracking_id"], "shipment", ["tracking_id"]),
]

# Columns whose values must be unique among rows with different primary keys.
UNIQUE_COLUMNS = [("clerk", "badge"), ("driver", "licence_no"), ("driver", "plate")]
