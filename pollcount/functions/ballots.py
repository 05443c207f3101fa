"""Column expressions over counted-ballot payloads.

The first six characters of ``votoapurado.voto`` hold the choice in the
main contest; the rest is a receipt code.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payload prefixes of the main contest: slate 1, slate 2 and blank.
SLATE1_CODE = "000001"
SLATE2_CODE = "000002"
BLANK_CODE = "000000"
KNOWN_CODES = (BLANK_CODE, SLATE1_CODE, SLATE2_CODE)
CHOICE_WIDTH = 6

# Choice classes, in report order.
CHOICE_CLASSES = ("chapa1", "chapa2", "branco", "nulo")

# Payload audit classes, in the order they are tested.
PAYLOAD_PROBLEMS = ("null", "empty", "leading_space", "short", "non_numeric",
                    "known", "unknown_code")


def choice_prefix(voto: Column) -> Column:
    """The first six characters of the payload (the whole value if shorter)."""
    return F.substring(voto, 1, CHOICE_WIDTH)


def choice_class(voto: Column) -> Column:
    """'chapa1', 'chapa2', 'branco', or 'nulo' for any other non-NULL payload.

    A NULL payload has no class; an empty, short or unknown payload is void.
    """
    prefix = choice_prefix(voto)
    return (F.when(prefix == SLATE1_CODE, F.lit("chapa1"))
            .when(prefix == SLATE2_CODE, F.lit("chapa2"))
            .when(prefix == BLANK_CODE, F.lit("branco"))
            .when(voto.isNotNull(), F.lit("nulo")))


def payload_problem(voto: Column) -> Column:
    """Shape of a payload; the first matching class of PAYLOAD_PROBLEMS wins."""
    prefix = choice_prefix(voto)
    return (F.when(voto.isNull(), F.lit("null"))
            .when(voto == "", F.lit("empty"))
            .when(voto.rlike(r"^\s"), F.lit("leading_space"))
            .when(F.length(voto) < CHOICE_WIDTH, F.lit("short"))
            .when(~prefix.rlike(r"^[0-9]{6}$"), F.lit("non_numeric"))
            .when(prefix.isin(*KNOWN_CODES), F.lit("known"))
            .otherwise(F.lit("unknown_code")))
