"""The document queries restated as DuckDB SQL."""

_EMAIL = r"'[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}'"
_PHONE = r"'\+[0-9]([ ().-]{0,2}[0-9]){7,14}'"
_SPACE = r"\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
_TOKEN = rf"'[!-/:-@\[-`{{-~]|[^!-/:-@\[-`{{-~{_SPACE}]+'"

MASKED_TOKEN_COUNTS = f"""
WITH a AS (SELECT doc_id, text, regexp_replace(text, {_EMAIL}, '[EMAIL]', 'g') AS named FROM documents),
b AS (SELECT *, regexp_replace(named, {_PHONE}, '[PHONE]', 'g') AS masked FROM a)
SELECT doc_id, len(regexp_extract_all(text, {_EMAIL})) AS emails,
       len(regexp_extract_all(named, {_PHONE})) AS phones,
       len(regexp_extract_all(text, {_TOKEN})) AS tokens_before,
       len(regexp_extract_all(masked, {_TOKEN})) AS tokens_after
FROM b"""
