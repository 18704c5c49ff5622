"""Normalize a question to a template with typed placeholders for numbers, names and units."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starforge.llm.expressions import find_matches

NUMBER, NAME, UNIT = PLACEHOLDERS = ("<number>", "<name>", "<unit>")

_TOKEN_PATTERN = r"[\p{L}\p{M}]++|[0-9]++(?:[.,][0-9]++)*+"

# English numbers that questions spell out.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion
""".upper().split()

# Units of length, mass, volume, time and money; the spelled-out ones also take a plural s.
_UNIT_NAMES = """
    millimeter centimeter meter metre kilometer kilometre yard mile milligram gram kilogram ton
    ounce pound milliliter liter litre cup pint gallon second minute hour day week month year cent
    dollar euro degree
""".upper().split()
_OTHER_UNITS = (
    "mm cm km inch inches foot feet ft mg kg oz lb lbs ml mph percent".upper().split()
)
UNITS = [*_UNIT_NAMES, *[f"{name}S" for name in _UNIT_NAMES], *_OTHER_UNITS]

# English words that are capitalized because they start a sentence, not because they are names.
SENTENCE_START_WORDS = """
    after all an and as at before but by calculate compute each every find for from given he her
    his how if in it its let of on she solve suppose that the their then there they this to we what
    when where which who why with you
""".upper().split()


def extract_tokens(text: Column) -> Column:
    """Extract the words and numbers from a text, dropping punctuation and whitespace."""
    return find_matches(text, _TOKEN_PATTERN)


def normalize_case(tokens: Column) -> Column:
    """Uppercase the tokens. Unlike lowercasing, this makes the German eszett match SS."""
    return F.transform(tokens, lambda token: F.upper(token))


def template_of(tokens: Column) -> Column:
    """Normalize case and replace numbers, units and names with placeholders.

    A name is any capitalized word that is not a number, a unit or a common sentence starter.
    """

    def normalize_token(token: Column, upper: Column) -> Column:
        is_capitalized = ~_first_char_in_range(token, "a", "z") & (
            F.ascii(token) == F.ascii(upper)
        )
        quantity_placeholder = F.when(upper.isin(UNITS), UNIT).otherwise(NUMBER)
        return (
            F.when(_first_char_in_range(token, "0", "9"), NUMBER)
            .when(upper.isin(NUMBER_WORDS + UNITS), quantity_placeholder)
            .when(
                is_capitalized & (token != upper) & ~upper.isin(SENTENCE_START_WORDS),
                NAME,
            )
            .otherwise(upper)
        )

    return F.zip_with(tokens, normalize_case(tokens), normalize_token)


def hash_tokens(template: Column) -> Column:
    """Hash each token up front so that its characters are read once instead of once per window."""
    return F.transform(template, lambda token: F.xxhash64(token))


def hash_window(hashes: Column, start: Column, width: int) -> Column:
    """Hash up to ``width`` token hashes from ``start``. Equivalent to hashing them as an array."""
    return F.xxhash64(*[F.get(hashes, start + offset) for offset in range(width)])


def window_at(tokens: Column, start: Column, width: Column) -> Column:
    """Return one window's tokens. Avoids ``slice``, which copies the whole array in a lambda."""
    return F.transform(F.sequence(start, start + width - 1), lambda i: tokens[i])


def _first_char_in_range(token: Column, min_char: str, max_char: str) -> Column:
    """Range-check the first character by comparing bytes, since decoding it would allocate."""
    return (token >= min_char) & (token < chr(ord(max_char) + 1))
