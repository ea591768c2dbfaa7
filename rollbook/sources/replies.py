"""Validate logged REST replies and parse the records they contain."""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from rollbook.functions.json_text import (
    get_json_member,
    parse_json_objects,
    parses_natively,
)
from rollbook.functions.json_walk import conform_to_shape, leaves, parse_document
from rollbook.functions.text import recode
from rollbook.operators.keyed import last_row_per_key
from rollbook.session import register_module_by_value
from rollbook.sources.entities import ENTITIES, RECORDS_KEY_BY_ENTITY
from rollbook.storage.notices import Outcome, build_notices

register_module_by_value(__name__)

HTTP_OK, HTTP_NO_DATA = 200, 204
REPLY_ORDER = ("fetched_at", "reply_id")


def validate_replies(replies: DataFrame) -> DataFrame:
    """Add a ``usable`` flag, true for status 204, or for status 200 with a JSON object or array as the body.

    Spark's parser handles nearly all bodies; only those it rejects fall back to the Python parser. If such a body
    is valid JSON, ``typed_body`` holds just its entity's fields, re-serialized in a form that Spark can parse.
    """
    shapes = _build_record_shapes()

    def coerce_batch(bodies: pa.Array, entities: pa.Array) -> pa.Array:
        return _coerce_bodies(shapes, bodies, entities)

    is_ok, is_empty = (
        F.col("http_status").eqNullSafe(status) for status in (HTTP_OK, HTTP_NO_DATA)
    )
    # Marked nondeterministic only to stop Spark from evaluating the UDF a second time for a filter.
    coerce_udf = F.arrow_udf(coerce_batch, "string").asNondeterministic()
    return (
        replies.withColumn("usable", is_empty | (is_ok & parses_natively("body")))
        .withColumn(
            "typed_body",
            coerce_udf(
                F.when(is_ok & ~F.col("usable"), F.make_valid_utf8("body")), "entity"
            ),
        )
        .withColumn("usable", F.col("usable") | F.isnotnull("typed_body"))
    )


def add_digest(replies: DataFrame) -> DataFrame:
    """Add a SHA-256 ``digest`` of each payload, so replies can be compared without rereading their bodies."""
    payload = F.when(F.col("http_status") == HTTP_OK, F.col("body")).otherwise("")
    return replies.withColumn("digest", F.unhex(F.sha2(payload, 256)))


@cache
def _build_record_shapes() -> dict[str, dict]:
    def to_shape(data_type: DataType) -> dict | list | None:
        if isinstance(data_type, StructType):
            return {field.name: to_shape(field.dataType) for field in data_type}
        return (
            [to_shape(data_type.elementType)]
            if isinstance(data_type, ArrayType)
            else None
        )

    return to_shape(
        StructType.fromDDL(
            ", ".join(
                f"{name} {entity.record_type}" for name, entity in ENTITIES.items()
            )
        )
    )


def _coerce_bodies(
    shapes: dict[str, dict], bodies: pa.Array, entities: pa.Array
) -> pa.Array:
    typed_bodies: list[str | None] = [None] * len(bodies)
    for index in pc.indices_nonzero(bodies.is_valid()).to_pylist():
        if (document := parse_document(bodies[index].as_py())) is not None:
            entity = entities[index].as_py()
            records_key = RECORDS_KEY_BY_ENTITY.get(entity)
            records = conform_to_shape(
                _records(document, records_key), [shapes.get(entity, {})]
            )
            typed_bodies[index] = json.dumps(
                {records_key: records} if records_key else records
            )
    return pa.array(typed_bodies, pa.string())


def _records(document: dict | list | None, records_key: str | None) -> list[dict]:
    if records_key:
        document = document.get(records_key) if isinstance(document, dict) else None
    return [
        record
        for record in (document if isinstance(document, list) else [document])
        if isinstance(record, dict)
    ]


def failure_reason() -> Column:
    """Return the reason code for an unusable reply."""
    status = F.col("http_status")
    return (
        F.when(status.isNull(), "timed_out")
        .when(status == HTTP_OK, "malformed_body")
        .otherwise("error_status")
    )


def build_unusable_notices(replies: DataFrame) -> DataFrame:
    unusable = validate_replies(replies).where("NOT usable")
    return build_notices(
        unusable, Outcome.QUARANTINED, failure_reason(), "reply_id", "body"
    ).distinct()


def filter_child_replies(replies: DataFrame, entity: str) -> DataFrame:
    """Return the replies for a child entity that have a non-null ``parent_id``."""
    return replies.where((F.col("entity") == entity) & F.isnotnull("parent_id"))


def get_latest_usable_replies(
    replies: DataFrame, request_keys: Sequence[str]
) -> DataFrame:
    """Return the latest usable reply per request. A later failure never overrides an earlier success."""
    return last_row_per_key(
        validate_replies(replies).where("usable"), request_keys, REPLY_ORDER
    )


def parse_records(entity: str, record_type: str | None = None) -> Column:
    """Parse a usable reply from ``validate_replies`` into an array of structs, with all entity fields by default."""
    records_key = ENTITIES[entity].records_under
    body = F.coalesce("typed_body", "body")
    document = get_json_member(body, records_key) if records_key else body
    records = parse_json_objects(document, record_type or ENTITIES[entity].record_type)
    return F.coalesce(F.when(F.col("http_status") == HTTP_OK, records), F.array())


def extract_student_observations(replies: DataFrame) -> DataFrame:
    """Return one row per student details reply: ``school_id``, ``student_id``, ordering columns and record fields."""
    details = validate_replies(
        filter_child_replies(replies, "student_details").where(
            F.col("http_status") == HTTP_OK
        )
    ).where("usable")
    first_record = F.inline(F.slice(parse_records("student_details"), 1, 1))
    return details.select(
        "school_id", F.col("parent_id").alias("student_id"), *REPLY_ORDER, first_record
    )


def extract_flat_records(replies: DataFrame) -> DataFrame:
    """Flatten the replies and explode them into one row per record."""
    return explode_records(flatten_replies(replies))


def flatten_replies(replies: DataFrame) -> DataFrame:
    """Replace ``body`` with ``records``, each a map from dotted path to leaf value as text. No schema is required.

    An unparseable body yields no records and sets ``problem`` to ``malformed_body``. Any nesting depth is supported.
    Flattening runs in Python because Spark's JSON functions neither recurse nor preserve number formatting.
    """
    flatten_udf = F.arrow_udf(
        _flatten_bodies, "records array<map<string, string>>, problem string"
    )
    flattened = flatten_udf(
        F.make_valid_utf8("body"), recode("entity", RECORDS_KEY_BY_ENTITY)
    )
    return replies.select("*", F.inline(F.array(flattened))).drop("body")


def explode_records(replies: DataFrame) -> DataFrame:
    """Explode ``flatten_replies`` output into rows with a 1-based ``record_no``, ``fields`` and ``record_key``.

    The key is the record's ID, falling back to the request's ``parent_id`` and then its ``school_id``.
    """
    records = replies.select(
        "*", F.posexplode("records").alias("record_no", "fields")
    ).drop("records", "problem")
    key = F.coalesce(
        F.try_element_at("fields", F.lit("ID")),
        "parent_id",
        F.col("school_id").cast("string"),
    )
    return records.withColumns({"record_no": F.col("record_no") + 1, "record_key": key})


def _flatten_bodies(bodies: pa.Array, records_under: pa.Array) -> pa.Array:
    paths = []
    values = []
    record_offsets = [0]
    reply_offsets = [0]
    problems = []
    for body, records_key in zip(bodies.to_pylist(), records_under.to_pylist()):
        document = parse_document(body)
        problems.append("malformed_body" if document is None else None)
        for fields in map(leaves, _records(document, records_key)):
            paths += fields
            values += fields.values()
            record_offsets.append(len(paths))
        reply_offsets.append(len(record_offsets) - 1)
    records = pa.ListArray.from_arrays(
        reply_offsets,
        pa.MapArray.from_arrays(
            record_offsets, _to_utf8_array(paths), _to_utf8_array(values)
        ),
    )
    return pa.StructArray.from_arrays(
        [records, _to_utf8_array(problems)], ["records", "problem"]
    )


def _to_utf8_array(texts: list[str | None]) -> pa.Array:
    """Build a string array, replacing lone surrogates (valid in JSON but not in UTF-8) with ``?`` as Spark does."""
    try:
        return pa.array(texts, pa.string())
    except UnicodeError:
        return pa.array(
            [text and text.encode(errors="replace") for text in texts], pa.string()
        )
