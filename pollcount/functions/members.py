"""JSON member lists and document lists.

``chapa.participantes`` is a JSON array of ``{"nome", "cargo"}`` objects
(element 0 the seat holder, element 1 the alternate) and
``inscrito.documentos`` a JSON array of ``{"url"}`` objects (element 0 the
photo, 1 an identity document, 2 the CV).  Extraction parses the text as a
variant, so malformed JSON is an error while a missing element, key or a
JSON null gives NULL.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

HOLDER, ALTERNATE = 0, 1
PHOTO, IDENTITY, CV = 0, 1, 2

MEMBER = T.ArrayType(T.StructType([
    T.StructField("nome", T.StringType()),
    T.StructField("cargo", T.StringType()),
]))

DOCUMENT = T.ArrayType(T.StructType([T.StructField("url", T.StringType())]))


def json_text(doc: Column, path: str) -> Column:
    """Text at JSON ``path`` (e.g. ``'$[0].nome'``); NULL when missing or JSON null."""
    return F.try_variant_get(F.parse_json(doc), path, "string")


def element_field(doc: Column, index: int, field: str) -> Column:
    """Field ``field`` of array element ``index`` as text."""
    return json_text(doc, f"$[{index}].{field}")


def array_length(doc: Column) -> Column:
    """Number of elements of a JSON array; NULL for NULL."""
    return F.json_array_length(doc)


def members_array(participantes: Column) -> Column:
    """The member list as ``array<struct<nome, cargo>>``."""
    return F.from_json(participantes, MEMBER)


def documents_array(documentos: Column) -> Column:
    """The document list as ``array<struct<url>>``."""
    return F.from_json(documentos, DOCUMENT)


def object_field(doc: Column, field: str) -> Column:
    """Field of a JSON object as text, e.g. the ``name`` of a regional."""
    return json_text(doc, f"$.{field}")
