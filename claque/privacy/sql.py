"""DuckDB reference SQL for the pseudonymized export. The other privacy jobs require AES."""

from claque.privacy import sample_keys


def _pseudonym(column: str) -> str:
    padded_key = sample_keys.PSEUDONYM_KEY.material.ljust(64, b"\0")
    inner_key, outer_key = (
        bytes(byte ^ pad for byte in padded_key).hex() for pad in (0x36, 0x5C)
    )
    inner_digest = f"unhex(sha256(unhex('{inner_key}') || encode({column})))"
    return f"sha256(unhex('{outer_key}') || {inner_digest}) AS {column}"


PSEUDONYMIZE_TWEETS_SQL = f"""
    SELECT {_pseudonym("conversation_id_str")}, created_at, favorite_count, {_pseudonym("id_str")},
           lang, quote_count, reply_count, retweet_count, {_pseudonym("user_id_str")},
           {_pseudonym("username")}, {_pseudonym("in_reply_to_screen_name_1")}
    FROM tweets"""
