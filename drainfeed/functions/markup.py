"""Convert raw or entity-escaped HTML task descriptions to plain text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from drainfeed.functions import ColumnOrName
from drainfeed.functions.text import empty_to_null, collapse_whitespace

# HTML entities to decode. The ampersand comes last so that each pass removes only one level of escaping.
ENTITIES = {"lt": "<", "gt": ">", "nbsp": " ", "quot": '"', "#39": "'", "amp": "&"}

# Elements whose content is not rendered.
HIDDEN_ELEMENTS = ("head", "style", "script")


def _apply_replacements(text: ColumnOrName, replacements: dict[str, str]) -> Column:
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def _replace_spans(
    text: Column, open_pattern: str, rest_pattern: str, filler: str = ""
) -> Column:
    """Replace each case-insensitive match of `open_pattern` followed by `rest_pattern` with `filler`.

    If one span is unclosed, all later spans are too. The second regex alternative then captures and
    preserves the remaining text in one match, avoiding a quadratic rescan from every later opening.
    """
    head, tail = open_pattern[0], open_pattern[1:]
    return F.regexp_replace(
        text,
        f"(?is){head}(?:{tail}{rest_pattern}|(?={tail})(?<=({head}))(.*))",
        f"$1$2{filler}",
    )


def undo_double_escapes(text: ColumnOrName) -> Column:
    """Remove one level of escaping from double-escaped entities, e.g. `&amp;lt;` becomes `&lt;`."""
    return _apply_replacements(
        text, {f"&amp;{name};": f"&{name};" for name in ENTITIES}
    )


def decode_entities(text: ColumnOrName) -> Column:
    return _apply_replacements(
        text, {f"&{name};": character for name, character in ENTITIES.items()}
    )


def clean_decode_first(text: ColumnOrName) -> Column:
    """Decode entities, then strip hidden elements (including their content) and all remaining tags."""
    decoded = decode_entities(text)
    visible = _replace_spans(decoded, "<!DOCTYPE", "[^>]*+>")
    for element in HIDDEN_ELEMENTS:
        visible = _replace_spans(visible, f"<{element}", f"[^>]*+>.*?</{element}>")
    # Most descriptions are not full HTML pages, so one check lets them skip the four regex passes above.
    is_page = decoded.rlike(f"(?i)<(?:!DOCTYPE|{'|'.join(HIDDEN_ELEMENTS)})")
    return empty_to_null(
        collapse_whitespace(
            _replace_spans(
                F.when(is_page, visible).otherwise(decoded), "<[^>]", "[^>]*+>"
            )
        )
    )


def clean_thoroughly(text: ColumnOrName) -> Column:
    """Undo double escaping, then apply `clean_decode_first`."""
    return clean_decode_first(undo_double_escapes(text))


def clean_tags_first(text: ColumnOrName) -> Column:
    """Decode entities and replace each tag with a space, preserving the content of hidden elements."""
    decoded = decode_entities(undo_double_escapes(text))
    return empty_to_null(
        collapse_whitespace(_replace_spans(decoded, "<[^>]", "[^>]*+>", filler=" "))
    )


def clean_escaped(text: ColumnOrName) -> Column:
    """Strip entity-escaped markup, leaving unescaped tags unchanged.

    Escaped tags containing any of the four characters in `&gt;` do not match, so `&lt;strong&gt;` is kept.
    This is intentional, for compatibility with existing feed text that was cleaned by the same rule.
    """
    tag_char_pattern = "[^&gt;]"
    text = F.regexp_replace(
        undo_double_escapes(text), f"(?i)&lt;!DOCTYPE{tag_char_pattern}*+&gt;", ""
    )
    for element in HIDDEN_ELEMENTS:
        text = _replace_spans(
            text, f"&lt;{element}{tag_char_pattern}*+&gt;", f".*?&lt;/{element}&gt;"
        )
    text = collapse_whitespace(
        F.regexp_replace(text, f"&lt;{tag_char_pattern}++&gt;", "")
    )
    return empty_to_null(_apply_replacements(text, {"&amp;": "&"}))


# Cleaners available to the inspection view. The feed then applies `clean_decode_first` to the result.
VIEW_CLEANERS = {
    "tags_first": clean_tags_first,
    "escaped": clean_escaped,
    "thorough": clean_thoroughly,
}
