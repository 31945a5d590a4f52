"""Replacing personal data by pseudonyms of the same format, with built-in functions only."""

import hashlib
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.llm.feistel import permute
from tripledger.llm.frames import let
from tripledger.llm.pii_formats import FORMATS, PiiFormat


def _candidate_pattern(formats: Sequence[PiiFormat]) -> str:
    """Any format between two edges of words. The ``T`` after the date of a timestamp is such an edge."""
    return rf"(?<![A-Za-z0-9])(?:{'|'.join(form.pattern for form in formats)})(?:(?![A-Za-z0-9])|(?=T\d\d:))"


def _select_by_index(number: Column, options: Iterable[Column]) -> Column:
    return F.coalesce(
        *(F.when(number == at, option) for at, option in enumerate(options))
    )


def _validate_candidate(value: Column, formats: Sequence[PiiFormat]) -> Column:
    """A candidate's ``value`` and the number of its ``format``, which is null if it fails that format's check."""
    fits = (
        F.when(value.rlike(f"^(?:{form.pattern})$"), F.when(form.is_valid(value), at))
        for at, form in enumerate(formats)
    )
    return F.struct(value.alias("value"), F.coalesce(*fits).alias("format"))


def _pseudonymize_candidate(
    found: Column, formats: Sequence[PiiFormat], key: str, inverse: bool
) -> Column:
    """What stands in for a candidate (``value``), and its ``kind``. An invalid one has none and stands for itself."""
    value, number = found["value"], found["format"]
    kind = F.lit([form.kind for form in formats])[number]

    def permuted(read: Column) -> Column:
        return permute(
            read["digit"], read["radix"], F.concat(F.lit(key), kind), inverse
        )

    digits = let(
        _select_by_index(number, (form.read(value) for form in formats)), permuted
    )
    written = let(
        digits,
        lambda new: _select_by_index(
            number, (form.write(value, new) for form in formats)
        ),
    )
    return F.struct(
        F.when(number.isNull(), value).otherwise(written).alias("value"),
        kind.alias("kind"),
    )


def _replace_pii(
    documents: DataFrame, key: str, formats: Sequence[PiiFormat], inverse: bool
) -> DataFrame:
    if not key:
        raise ValueError("Pseudonyms need a key")
    text = F.col("text")
    pattern = _candidate_pattern(formats)
    fixed_key = hashlib.sha256(key.encode()).hexdigest()
    found = F.transform(
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda value: _validate_candidate(value, formats),
    )

    def spliced(replacements: Column) -> Column:
        parts = F.zip_with(
            F.split(text, pattern),
            replacements["value"],
            lambda gap, new: F.concat_ws("", gap, new),
        )
        kinds = F.coalesce(F.array_compact(replacements["kind"]), F.array())
        new = F.when(F.size(kinds) > 0, F.array_join(parts, "")).otherwise(text)
        return F.struct(new.alias("new"), kinds.alias("kinds"))

    result = let(
        F.transform(
            found, lambda one: _pseudonymize_candidate(one, formats, fixed_key, inverse)
        ),
        spliced,
    )
    return documents.withColumn("text", result).withColumns(
        {"text": text["new"], "pii_kinds": text["kinds"]}
    )


def pseudonymize(
    documents: DataFrame, key: str, formats: Sequence[PiiFormat] = FORMATS
) -> DataFrame:
    """Replace personal data in ``text``, and list the ``pii_kinds`` of the replaced values in their order.

    Card numbers, IBANs, social security numbers, IP addresses, phone numbers and dates are validated, permuted
    under ``key`` and written back as valid values of the same layout. Mail addresses and credentials keep their
    pattern of letters and digits. Equal values get equal pseudonyms in every document and every run, however they
    are punctuated, and different values get different ones. That needs no table of values and no shuffle. A date
    with slashes is read month first; one that can only be day first is linked within that layout alone.

    A credential is the whole run of letters, digits and ``_/+-`` after a name like ``token =``, however long, if it
    has at least eight characters and a digit.

    Whoever has the key can undo this, and so can whoever reads the job's query plans, which hold its digest.

    Values that fail their check, like null and empty texts, stay as they are. Where formats overlap, the match
    that starts first wins, and then the earlier format. Each row is rewritten alone and whole, however long or
    often repeated, and keeps its other columns. No rows give no rows.
    """
    return _replace_pii(documents, key, formats, inverse=False)


def restore(
    documents: DataFrame, key: str, formats: Sequence[PiiFormat] = FORMATS
) -> DataFrame:
    """Undo ``pseudonymize`` with the same key and formats."""
    return _replace_pii(documents, key, formats, inverse=True)
