"""Table specifications: one declaration per table drives reading, loading, validation and cascading deletes."""

from __future__ import annotations

from dataclasses import dataclass

REPORTING_YEAR = 102

# Allowed values for categorical columns.
LANGUAGES = (
    "Bengali",
    "English",
    "English and Hindi",
    "English and Marathi",
    "English, Telugu and Urdu",
    "Gujarathi",
    "Hindi",
    "Kannada",
    "Konkani",
    "Malayalam",
    "Marathi",
    "Multi lng",
    "Nepali",
    "Not known",
    "Oriya",
    "Other",
    "Sanskrit",
    "Sindhi",
    "Tamil",
    "Telugu",
    "Urdu",
)
CATEGORIES = (
    "High School",
    "Others",
    "Pri. with U.Pri.",
    "Pri. with UP",
    "Pri. with UP, Sec/HS",
    "Primary",
    "U Primary only",
)
MANAGEMENTS = ("Central Govt.", "Department of Education", "Others", "Pvt. Unaided")
INTAKES = ("Boys", "Girls", "Co-ed")
SEXES = ("male", "female")
HIERARCHY_TYPES = (1, 2, 3)
HIERARCHY_LEVELS = (9, 10, 11, 12, 13, 14, 15)
FORM_CONTROLS = ("text", "numeric", "radio", "checkbox")


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints.

    `default` applies when the column is missing from the input; it never replaces a null.
    `parent` is the table that this foreign key references, and `no_parent` is a sentinel value
    meaning "no parent". With `cascades`, deleting the parent row also deletes this row.
    """

    name: str
    type: str = "string"
    required: bool = False
    max_length: int | None = None
    allowed: tuple = ()
    default: str | None = None
    is_point: bool = False
    parent: str | None = None
    no_parent: int | None = None
    cascades: bool = False


@dataclass(frozen=True)
class TableSpec:
    """A table schema. The first column identifies a row in validation findings and is the target of foreign keys."""

    name: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)


def table(name: str, *fields: Field) -> TableSpec:
    """Declare a table."""
    return TableSpec(name, fields)


def _id(name: str, **constraints) -> Field:
    return Field(name, "bigint", required=True, **constraints)


SCHOOL_ATTRIBUTES = (
    Field("dise_code", max_length=14),
    Field("name", required=True, max_length=300),
    Field("cat", allowed=CATEGORIES),
    Field("sex", allowed=INTAKES, default="Co-ed"),
    Field("moi", allowed=LANGUAGES, default="English"),
    Field("mgmt", allowed=MANAGEMENTS, default="Department of Education"),
    Field("status", "int", required=True),
)
ADDRESS_FIELDS = (
    Field("address", max_length=1000),
    Field("area", max_length=1000),
    Field("pincode", max_length=20),
    Field("landmark", max_length=1000),
    Field("instidentification", max_length=1000),
    Field("instidentification2", max_length=1000),
    Field("bus", max_length=1000),
)
_SEAT_SCHEMA = "struct<constituency: string, rep: string, party: string>"

BOUNDARIES = table(
    "boundaries",
    _id("bid"),
    Field("parent", "bigint", parent="boundaries", no_parent=0),
    Field("name", required=True, max_length=300),
    Field("hid", "int", required=True, allowed=HIERARCHY_LEVELS),
    Field("btype", "int", required=True, allowed=HIERARCHY_TYPES),
    Field("coord_type"),
    Field("coord"),
)
SCHOOLS = table(
    "schools",
    _id("sid"),
    _id("bid", parent="boundaries", cascades=True),
    *SCHOOL_ATTRIBUTES,
    *ADDRESS_FIELDS,
    Field("coord"),
    Field("mla", _SEAT_SCHEMA),
    Field("mp", _SEAT_SCHEMA),
)
CLASSES = table(
    "classes",
    _id("clid"),
    Field("sid", "bigint", parent="schools"),
    Field("name", required=True, max_length=50),
    Field("section", max_length=1),
)
STUDENTS = table(
    "students",
    _id("stuid"),
    _id("cid"),
    Field("otherstudentid", max_length=100),
    Field("status", "int", required=True),
    Field("name", max_length=300),
    Field("dob", "date"),
    Field("sex", required=True, allowed=SEXES, default="male"),
    Field("mt", allowed=LANGUAGES, default="English"),
)
ENROLMENTS = table(
    "enrolments",
    _id("stuid", parent="students", cascades=True),
    _id("clid", parent="classes", cascades=True),
    Field("ayid", "int", required=True),
    Field("status", "int", required=True),
)
PROGRAMMES = table(
    "programmes",
    _id("pid"),
    Field("name", required=True, max_length=300),
    Field("start_date", "date"),
    Field("end_date", "date"),
    Field("btype", "int", required=True, allowed=HIERARCHY_TYPES),
    Field("ayid", "int"),
    Field("partner"),
    Field("kind"),
)
ASSESSMENTS = table(
    "assessments",
    _id("assid"),
    Field("pid", "bigint", parent="programmes", cascades=True),
    Field("name", required=True, max_length=300),
    Field("start_date", "date"),
    Field("end_date", "date"),
    Field("baseline", "boolean", required=True),
)
QUESTIONS = table(
    "questions",
    _id("qid"),
    Field("assid", "bigint", parent="assessments", cascades=True),
    Field("description", required=True, max_length=100),
    Field("qtype", "int"),
    Field("maxmarks", "decimal(18,2)"),
    Field("minmarks", "decimal(18,2)", default="0"),
    Field("grade", max_length=100),
)
EVALUATIONS = table(
    "evaluations",
    _id("qid", parent="questions", cascades=True),
    _id("stuid", parent="students", cascades=True),
    Field("mark", "decimal(5,2)"),
    Field("grade", max_length=2),
)
STORIES = table(
    "stories",
    _id("story_id"),
    Field("sid", "bigint", parent="schools"),
    Field("name", max_length=100),
    Field("email", max_length=100),
    Field("telephone", max_length=50),
    Field("dateofvisit", max_length=50),
    Field("comments", max_length=500),
    Field("chkboxes"),
    Field("files", "array<struct<name: string, content: binary, verified: string>>"),
    Field("received_at", "timestamp", required=True),
)
STORY_QUESTIONS = table(
    "story_questions",
    _id("sqid"),
    Field("display", "boolean", required=True),
    Field("hiertype", "int"),
    Field("qtext", max_length=500),
    Field("qfield", max_length=50),
    Field("qtype", allowed=FORM_CONTROLS),
    Field("choices", "array<array<string>>"),
)
CAMERA_FILES = table(
    "camera_files", _id("story_id"), Field("name"), Field("content", "binary")
)
SITE_FILES = table(
    "site_files",
    Field("file_path", required=True),
    Field("modified_at", "timestamp", required=True),
    Field("body"),
)

# In dependency order: parent tables come before the tables that reference them.
SOURCE_TABLES = {
    spec.name: spec
    for spec in (
        BOUNDARIES,
        SCHOOLS,
        CLASSES,
        STUDENTS,
        ENROLMENTS,
        PROGRAMMES,
        ASSESSMENTS,
        QUESTIONS,
        EVALUATIONS,
        STORIES,
        STORY_QUESTIONS,
        CAMERA_FILES,
        SITE_FILES,
    )
}

# Tables loaded from SQL INSERT dumps.
DUMPED_BOUNDARY = table(
    "tb_boundary",
    _id("id"),
    Field("parent", "bigint"),
    Field("name", required=True, max_length=300),
    Field("hid", "int", required=True, allowed=HIERARCHY_LEVELS),
    Field("type", "int", required=True, allowed=HIERARCHY_TYPES),
)
DUMPED_ADDRESS = table("tb_address", _id("id"), *ADDRESS_FIELDS)
DUMPED_SCHOOL = table(
    "tb_school",
    _id("id"),
    _id("aid", parent="tb_address"),
    _id("bid", parent="tb_boundary"),
    *SCHOOL_ATTRIBUTES,
)
DUMPED_SCHOOL_POINT = table("inst_coord", _id("instid"), Field("coord", is_point=True))
DUMPED_BOUNDARY_POINT = table(
    "boundary_coord",
    _id("id_bndry"),
    Field("type", required=True, max_length=20),
    Field("coord", is_point=True),
)
