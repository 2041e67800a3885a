"""Test the privacy jobs against row-by-row reference implementations in plain Python."""

from collections import Counter
from functools import cache

from claque.privacy import archive, queries
from claque.privacy.erasure import erase_authors
from claque.privacy.sample_keys import CURRENT_KEY, NEXT_KEY, OLD_KEY
from claque.schemas import ID_COLUMNS
from claque.sources.dataset import read_table, read_tweets
from claque.sources.tables import Table
from tests.support import fernet
from tests.support.compare import (
    LARGE_DATA_CONFIG,
    assert_tweets_encrypted,
    assert_rows_equal,
    settings,
)
from tests.support.datasets import START, read_rows, make_tweets_df
from tests.support.faults import stopped_before

KEYS = [CURRENT_KEY, OLD_KEY]


@cache
def opened(token):
    return fernet.decrypt(token, CURRENT_KEY.material, OLD_KEY.material)


def plain_id(token):
    return None if opened(token) == "nan" else opened(token)


def author_of(archived):
    token = archived["user_id_str"]
    return token if plain_id(token) is None else plain_id(token)


def copy_to_table(spark, data_dir, name, output_dir):
    table = Table(spark, f"{output_dir}/{name}")
    table.replace(read_table(spark, data_dir, name))
    return table


def test_protect_tweets_returns_encrypted_copy(spark, data_dir):
    assert_tweets_encrypted(
        queries.protect_tweets(spark, data_dir), read_rows(data_dir, "tweets")
    )


def test_decrypt_archive_matches_reference(spark, data_dir):
    expected = [
        [
            *(row | {name: plain_id(row[name]) for name in ID_COLUMNS}).values(),
            sum(
                row[name] is not None and opened(row[name]) is None
                for name in ID_COLUMNS
            ),
        ]
        for row in read_rows(data_dir, "encrypted_tweets")
    ]
    assert_rows_equal(queries.decrypt_archive(spark, data_dir), expected)


def test_token_audit_matches_reference(spark, data_dir):
    findings = {}
    for row in read_rows(data_dir, "encrypted_tweets"):
        for name in ID_COLUMNS:
            token = row[name]
            findings.setdefault((row["run_at"], name), []).append(
                [
                    token is None,
                    token is not None and not fernet.is_well_formed(token),
                    fernet.decrypt(token, OLD_KEY.material) is not None,
                    fernet.decrypt(token, CURRENT_KEY.material) is not None,
                    fernet.is_well_formed(token) and opened(token) is None,
                    opened(token) == "nan",
                    bool(plain_id(token))
                    and plain_id(token) in (row["tweet_url"] or ""),
                ]
            )
    expected = [(*key, *map(sum, zip(*rows))) for key, rows in findings.items()]
    assert_rows_equal(queries.token_audit(spark, data_dir), expected)


def test_key_rotation_reencrypts_decryptable_tokens(spark, data_dir):
    def normalise_row(row, decrypt):
        plaintexts = {name: decrypt(row[name]) for name in ID_COLUMNS}
        decrypted = {
            name: ("opens to", text)
            for name, text in plaintexts.items()
            if text is not None
        }
        return (
            row
            | decrypted
            | {"rotated_tokens": row.get("rotated_tokens", len(decrypted))}
        )

    rotated = [
        row.asDict() for row in queries.rotate_archive_key(spark, data_dir).collect()
    ]
    assert_rows_equal(
        (
            normalise_row(row, lambda t: fernet.decrypt(t, NEXT_KEY.material)).values()
            for row in rotated
        ),
        (
            normalise_row(row, opened).values()
            for row in read_rows(data_dir, "encrypted_tweets")
        ),
    )
    tokens = [row[name] for row in rotated for name in ID_COLUMNS]
    assert all(opened(token) is None for token in tokens)
    new_tokens = {
        token
        for token in tokens
        if fernet.decrypt(token, NEXT_KEY.material) is not None
    }
    assert len(new_tokens) == sum(row["rotated_tokens"] for row in rotated)


def test_rotated_archive_supports_append_and_second_rotation(
    spark, awkward_dir, tmp_path
):
    table = copy_to_table(spark, awkward_dir, "encrypted_tweets", tmp_path)
    ids = [row.id_str for row in archive.archived_ids(table.read(), KEYS).collect()]
    table.replace(archive.rotate(table.read(), KEYS, NEXT_KEY))
    archive.append_new_tweets(
        table, make_tweets_df(spark, [{"id_str": "new"}]), [NEXT_KEY], START
    )
    table.replace(archive.rotate(table.read(), [NEXT_KEY], OLD_KEY))
    assert_rows_equal(
        archive.archived_ids(table.read(), [OLD_KEY]).select("id_str"),
        zip([*ids, "new"]),
    )


def test_archive_merge_counts_rows_per_tweet_id(spark, data_dir):
    id_counts = Counter(
        plain_id(row["id_str"]) for row in read_rows(data_dir, "encrypted_tweets")
    )
    new_ids = {row["id_str"] for row in read_rows(data_dir, "tweets")} - set(id_counts)
    expected = [
        *((id_str, n, False) for id_str, n in id_counts.items()),
        *((id_str, 1, True) for id_str in new_ids),
    ]
    expected_with_id = (row for row in expected if row[0] is not None)
    assert_rows_equal(queries.merge_into_archive(spark, data_dir), expected_with_id)


def test_archive_merge_appends_encrypted_latest_fetch_exactly_once(
    spark, awkward_dir, tmp_path
):
    table = copy_to_table(spark, awkward_dir, "encrypted_tweets", tmp_path)
    tweets = read_tweets(spark, awkward_dir)
    run_at = START.replace(year=2025)
    with stopped_before("_commits"):
        archive.append_new_tweets(table, tweets, KEYS, run_at)
    for _ in range(2):
        archive.append_new_tweets(table, tweets, KEYS, run_at)

    rows = table.read().collect()
    archived = read_rows(awkward_dir, "encrypted_tweets")
    assert_rows_equal(
        (r for r in rows if r.run_at != run_at), (row.values() for row in archived)
    )
    appended = [row for row in rows if row.run_at == run_at]
    fetches_by_id = {}
    for tweet in read_rows(awkward_dir, "tweets"):
        fetches_by_id.setdefault(tweet["id_str"], []).append(tweet)
    new_ids = set(fetches_by_id) - {
        None,
        *(plain_id(row["id_str"]) for row in archived),
    }
    assert sorted(
        fernet.decrypt(row.id_str, CURRENT_KEY.material) for row in appended
    ) == sorted(new_ids)
    for row in appended:
        fetches = fetches_by_id[opened(row.id_str)]
        last_fetched_at = max(tweet["fetched_at"] for tweet in fetches)
        assert row.retweet_count in [
            t["retweet_count"] for t in fetches if t["fetched_at"] == last_fetched_at
        ]
        assert "'" not in (row.full_text or "")


def test_erasure_reports_request_and_row_counts_per_author(spark, data_dir):
    request_times = {}
    for request in read_rows(data_dir, "erasure_requests"):
        request_times.setdefault(request["user_id_str"], []).append(
            request["requested_at"]
        )
    request_times.pop(None, None)
    plaintext_counts = Counter(
        row["user_id_str"] for row in read_rows(data_dir, "tweets")
    )
    encrypted_counts = Counter(map(author_of, read_rows(data_dir, "encrypted_tweets")))
    expected = [
        (a, len(t), min(t), plaintext_counts[a], encrypted_counts[a])
        for a, t in request_times.items()
    ]
    assert_rows_equal(queries.erase_accounts(spark, data_dir), expected)


def test_erasure_leaves_other_rows_unchanged(spark, awkward_dir, tmp_path):
    author_getters = {
        "tweets": lambda row: row["user_id_str"],
        "encrypted_tweets": author_of,
    }
    tables = {
        name: copy_to_table(spark, awkward_dir, name, tmp_path)
        for name in author_getters
    }
    with settings(spark, LARGE_DATA_CONFIG):
        erase_authors(
            read_table(spark, awkward_dir, "erasure_requests"), *tables.values(), KEYS
        )
    erased_ids = {
        row["user_id_str"] for row in read_rows(awkward_dir, "erasure_requests")
    } - {None}
    for name, get_author in author_getters.items():
        rows = read_rows(awkward_dir, name)
        expected = [row.values() for row in rows if get_author(row) not in erased_ids]
        assert 0 < len(expected) < len(rows)
        assert_rows_equal(tables[name].read(), expected)
        assert tables[name].superseded() == []


def test_erasure_reports_old_versions_pending_deletion(spark, awkward_dir, tmp_path):
    tables = [
        copy_to_table(spark, awkward_dir, n, tmp_path)
        for n in ("tweets", "encrypted_tweets")
    ]
    reopened = (Table(spark, table.path) for table in tables)
    erasure = erase_authors(
        read_table(spark, awkward_dir, "erasure_requests"), *reopened, KEYS
    )
    assert not erasure.is_complete
    assert erasure.pending_folders == [
        folder for table in tables for folder in table.folders()
    ]


def test_id_equal_to_null_sentinel_is_merged_once(spark, empty_dir, tmp_path):
    table = copy_to_table(spark, empty_dir, "encrypted_tweets", tmp_path)
    for _ in range(2):
        archive.append_new_tweets(
            table, make_tweets_df(spark, [{"id_str": "nan"}]), KEYS, START
        )
    assert table.read().count() == 1
