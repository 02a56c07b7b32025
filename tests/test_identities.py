"""Artist identities against a small union-find, and by hand-written chains."""

import random

from builders import raw_rows

from chartflow.operators.identities import artist_identities


def record(name, provider_id, source, kind="artist"):
    fields = ("artist_name", "artist_id") if kind == "artist" else ("primary_artist_name", "primary_artist_id")
    out = dict(zip(fields, (name, provider_id)))
    return out if source is None else {**out, "source": source}


def identities(spark, artists, tracks=()):
    rows = artist_identities(raw_rows(spark, [(r, 1, i) for i, r in enumerate(artists)]),
                             raw_rows(spark, [(r, 2, i) for i, r in enumerate(tracks)])).collect()
    found = {r.artist_name_key: (r.identity, r.name_keys, r.provider_ids) for r in rows}
    assert len(found) == len(rows)
    return found


def test_names_join_through_shared_ids_and_equal_ids_of_other_sources_do_not(spark):
    artists = [record(" Nova ", "1", None), record("Novva", "1", "spotify"), record("Novva", "7", "deezer"),
               record("Orion", "1", "deezer"), record("Lone", None, "lastfm"), record("Blank", "", "lastfm"),
               record("", "1", "spotify"), record(None, "1", "spotify")]
    tracks = [record("nova X", "7", "deezer", "track"), record("Lone", None, "deezer", "track")]
    assert identities(spark, artists, tracks) == {
        "nova": ("nova", 3, 2), "novva": ("nova", 3, 2), "nova x": ("nova", 3, 2), "orion": ("orion", 1, 1),
        "lone": ("lone", 1, 0), "blank": ("blank", 1, 0)}


def test_long_chains_and_random_links_match_union_find(spark):
    rng = random.Random(4)
    pairs = [(f"name{i:03}", f"id{i // 2 if i % 2 else i // 2 - 1}") for i in range(1, 120)]
    pairs = [(n, f"{i}") for n, i in pairs] + [(f"x{rng.randrange(60)}", f"y{rng.randrange(60)}") for _ in range(70)]
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for name, provider_id in pairs:
        parent[root(("name", name))] = root(("id", provider_id))
    groups = {}
    for node in list(parent):
        groups.setdefault(root(node), []).append(node)
    expected = {}
    for nodes in groups.values():
        names = [n for kind, n in nodes if kind == "name"]
        expected |= {n: (min(names), len(names), len(nodes) - len(names)) for n in names}
    assert identities(spark, [record(n, i, "lastfm") for n, i in pairs]) == expected
    assert len(expected) > len(groups)


def test_no_records(spark):
    assert identities(spark, []) == {}
