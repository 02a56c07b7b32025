"""Provider responses to canonical records.

Stored HTTP responses are unwrapped into one row per listed item (keeping the
item as VARIANT and its arrival order: feed rank, page, fetch time, response
id, position) and each provider's items are normalised into the canonical
track, artist and audio-feature records. "First occurrence wins" rules are a
``row_number`` over the arrival order per (run day, id), never
``dropDuplicates``, which would keep an arbitrary row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartflow.functions import expressions as X
from chartflow.functions import variant as V
from chartflow.operators.dedupe import first_non_empty_per_key, first_per_key

PROVIDERS = ["lastfm", "deezer", "spotify"]

ARRIVAL = ["feed_rank", "page", "fetched_at", "response_id", "position"]

# Item list of each (provider, endpoint): the JSON path of the list, and the
# field holding the item inside each entry ('' when the entry is the item).
ITEM_PATHS = [
    ("lastfm", "chart.gettoptracks", "$.tracks.track", ""),
    ("lastfm", "tag.gettoptracks", "$.tracks.track", ""),
    ("lastfm", "chart.gettopartists", "$.artists.artist", ""),
    ("deezer", None, "$.data", ""),
    ("spotify", "search", "$.tracks.items", ""),
    ("spotify", "playlist", "$.items", "$.track"),
    ("spotify", "audio_features", "$.audio_features", ""),
    ("spotify", "artists", "$.artists", ""),
]

# Which canonical entity each endpoint's items feed.
ENTITY_OF = [
    ("lastfm", "chart.gettoptracks", "tracks"),
    ("lastfm", "chart.gettopartists", "artists"),
    ("deezer", None, "tracks"),
    ("spotify", "search", "tracks"),
    ("spotify", "playlist", "tracks"),
    ("spotify", "artists", "artists"),
    ("spotify", "audio_features", "audio_features"),
]

TRACK_FIELDS = [
    ("track_id", "string"), ("track_name", "string"), ("duration_ms", "bigint"),
    ("explicit", "boolean"), ("popularity", "bigint"), ("track_number", "bigint"),
    ("preview_url", "string"), ("album_id", "string"), ("album_name", "string"),
    ("album_type", "string"), ("release_date", "string"), ("primary_artist_id", "string"),
    ("primary_artist_name", "string"), ("all_artist_ids", "array<string>"),
    ("source", "string"),
]

ARTIST_FIELDS = [
    ("artist_id", "string"), ("artist_name", "string"), ("genres", "array<string>"),
    ("popularity", "bigint"), ("followers", "bigint"), ("image_url", "string"),
    ("source", "string"),
]

AUDIO_FIELDS = (
    [("danceability", "double"), ("energy", "double"), ("loudness", "double"),
     ("speechiness", "double"), ("acousticness", "double"), ("instrumentalness", "double"),
     ("liveness", "double"), ("valence", "double"), ("tempo", "double"),
     ("duration_ms", "bigint"), ("time_signature", "bigint"), ("key", "bigint"),
     ("mode", "bigint")])

FEATURE_FIELDS = [("track_id", "string"), *AUDIO_FIELDS, ("source", "string"),
                  ("bpm", "double"), ("explicit", "boolean"), ("rank", "bigint")]


def provider_name(c: Column | str) -> Column:
    return F.lower(F.trim(X.col(c)))


def _matches(provider: str, endpoint: str | None) -> Column:
    cond = F.col("provider") == provider
    if endpoint is not None:
        cond = cond & (F.col("endpoint") == endpoint)
    return cond


def _field_getter(path: str):
    return lambda e: V.get(e, path)


def _entry_lists(body: Column) -> Column:
    """The array<variant> of item entries of each response, per provider and endpoint."""
    out = None
    for provider, endpoint, path, inner in ITEM_PATHS:
        entries = V.array(body, path)
        if inner:
            entries = F.transform(entries, _field_getter(inner))
        out = (F.when(_matches(provider, endpoint), entries) if out is None
               else out.when(_matches(provider, endpoint), entries))
    return out


def classify(responses: DataFrame) -> DataFrame:
    """Each response with normalised provider, parsed body, entries and its class.

    error: status not 200, body missing or not a JSON object, or a top-level
    ``error`` key; empty: no non-null entries (or no list); ok otherwise.
    """
    df = responses.withColumn("provider", provider_name("provider"))
    body = V.parse("body")
    usable = (F.coalesce(F.col("status") == 200, F.lit(False))
              & V.is_object_text("body")
              & V.get(body, "$.error").isNull())
    entries = _entry_lists(body)
    kept = F.filter(entries, lambda e: V.present(e))
    return (df.withColumn("usable", usable)
            .withColumn("entries", F.when(F.col("usable"), entries))
            .withColumn("n_items", F.when(F.col("usable"), F.coalesce(F.size(kept), F.lit(0))))
            .withColumn("response_class",
                        F.when(~F.col("usable"), "error")
                        .when(F.col("n_items") == 0, "empty").otherwise("ok")))


def unwrap(responses: DataFrame) -> DataFrame:
    """One row per non-null listed item of each usable response, item kept as VARIANT."""
    meta = ["response_id", "provider", "endpoint", "run_date", "feed_rank", "page", "fetched_at"]
    exploded = (classify(responses).filter(F.col("usable"))
                .select(*meta, F.posexplode("entries").alias("position", "item")))
    return exploded.filter(V.present(F.col("item")))


def unwrap_responses(responses: DataFrame) -> DataFrame:
    """Unwrapped items with the item as JSON text."""
    return unwrap(responses).select(
        "response_id", "provider", "endpoint", "run_date", "feed_rank", "page", "fetched_at",
        F.col("position").cast("int").alias("position"), F.to_json("item").alias("item"))


def response_health(responses: DataFrame) -> DataFrame:
    """Counts of ok, empty and error responses and of listed items, per provider and endpoint."""
    c = classify(responses)
    return c.groupBy("provider", "endpoint").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(F.col("response_class") == "ok").alias("ok_count"),
        F.count_if(F.col("response_class") == "empty").alias("empty_count"),
        F.count_if(F.col("response_class") == "error").alias("error_count"),
        F.coalesce(F.sum(F.when(F.col("response_class") == "ok", F.col("n_items"))), F.lit(0))
        .cast("long").alias("items"))


def items_of(items: DataFrame, provider: str, endpoints: list[str] | None = None) -> DataFrame:
    df = items.filter(F.col("provider") == provider)
    if endpoints is not None:
        df = df.filter(F.col("endpoint").isin(endpoints))
    return df


def _name_or_blank(v: Column, path: str) -> Column:
    """Text at ``path``: '' when the key is absent, NULL when it holds JSON null."""
    raw = V.get(v, path)
    return F.when(raw.isNull(), F.lit("")).when(F.is_variant_null(raw), F.lit(None)) \
        .otherwise(V.text(v, path))


def _typed(fields: list[tuple[str, str]], values: dict[str, Column]) -> list[Column]:
    return [values.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in fields]


def _single_id_list(c: Column) -> Column:
    return F.when(c.isNull(), F.array().cast("array<string>")).otherwise(F.array(c))


# ---- Last.fm -------------------------------------------------------------------------

def lastfm_tracks(items: DataFrame) -> DataFrame:
    """Last.fm track-chart items as canonical tracks, first per (run day, track id)."""
    v = F.col("item")
    artist_name = V.text(v, "$.artist.name")
    artist_id = X.blank_to_null(V.text(v, "$.artist.mbid"))
    track_id = X.fallback_id(V.text(v, "$.mbid"), artist_name, V.text(v, "$.name"))
    values = {
        "track_id": track_id,
        "track_name": _name_or_blank(v, "$.name"),
        "duration_ms": X.safe_int(V.text(v, "$.duration")),
        "explicit": F.lit(False),
        "popularity": X.safe_int(V.text(v, "$.playcount")),
        "primary_artist_id": artist_id,
        "primary_artist_name": F.coalesce(artist_name, F.lit("")),
        "all_artist_ids": _single_id_list(artist_id),
        "source": F.lit("lastfm"),
    }
    rows = items_of(items, "lastfm", ["chart.gettoptracks"]).select(
        "run_date", *ARRIVAL, *_typed(TRACK_FIELDS, values))
    return first_per_key(rows, ["run_date", "track_id"], ARRIVAL)


def lastfm_artists(items: DataFrame, tracks: DataFrame) -> DataFrame:
    """Last.fm artist-chart rows, then a zero-count stub per track artist; chart rows win."""
    v = F.col("item")
    name = V.text(v, "$.name")
    chart = items_of(items, "lastfm", ["chart.gettopartists"]).select(
        "run_date", F.lit(0).alias("_part"), *ARRIVAL,
        *_typed(ARTIST_FIELDS, {
            "artist_id": X.fallback_id(V.text(v, "$.mbid"), name),
            "artist_name": _name_or_blank(v, "$.name"),
            "genres": F.array(),
            "popularity": X.safe_int(V.text(v, "$.playcount")),
            "followers": X.safe_int(V.text(v, "$.listeners")),
            "source": F.lit("lastfm"),
        }))
    stubs = tracks.filter(F.col("primary_artist_name") != "").select(
        "run_date", F.lit(1).alias("_part"), *ARRIVAL,
        *_typed(ARTIST_FIELDS, {
            "artist_id": F.coalesce(F.col("primary_artist_id"),
                                    X.fallback_id(F.lit(None), "primary_artist_name")),
            "artist_name": F.col("primary_artist_name"),
            "genres": F.array(),
            "popularity": F.lit(0),
            "followers": F.lit(0),
            "source": F.lit("lastfm"),
        }))
    both = chart.unionByName(stubs)
    kept = first_non_empty_per_key(both, "artist_id", ["_part", *ARRIVAL], partition=["run_date"])
    return kept.withColumn("from_chart", F.col("_part") == 0).drop("_part")


# ---- Deezer --------------------------------------------------------------------------

def deezer_valid(items: DataFrame) -> DataFrame:
    """Deezer items whose id and title are both truthy."""
    v = F.col("item")
    return items_of(items, "deezer").filter(V.truthy(V.get(v, "$.id"))
                                            & V.truthy(V.get(v, "$.title")))


def deezer_track_rows(valid: DataFrame) -> DataFrame:
    v = F.col("item")
    artist_id = V.text(v, "$.artist.id")
    values = {
        "track_id": V.text(v, "$.id"),
        "track_name": V.text(v, "$.title"),
        "duration_ms": F.coalesce(V.get(v, "$.duration", "bigint"), F.lit(0)) * 1000,
        "explicit": F.coalesce(V.get(v, "$.explicit_lyrics", "boolean"), F.lit(False)),
        "popularity": F.coalesce(V.get(v, "$.rank", "bigint"), F.lit(0)),
        "album_id": V.text(v, "$.album.id"),
        "album_name": F.coalesce(V.text(v, "$.album.title"), F.lit("")),
        "album_type": F.lit("album"),
        "release_date": F.coalesce(V.text(v, "$.album.release_date"), F.lit("")),
        "preview_url": V.text(v, "$.preview"),
        "primary_artist_id": artist_id,
        "primary_artist_name": F.coalesce(V.text(v, "$.artist.name"), F.lit("")),
        "all_artist_ids": _single_id_list(artist_id),
        "source": F.lit("deezer"),
    }
    return valid.select("run_date", "endpoint", *ARRIVAL, *_typed(TRACK_FIELDS, values))


def deezer_tracks(items: DataFrame) -> DataFrame:
    """Deezer items of all feeds as canonical tracks; the earliest feed wins per track id."""
    rows = deezer_track_rows(deezer_valid(items)).drop("endpoint")
    return first_per_key(rows, ["run_date", "track_id"], ARRIVAL)


def deezer_artists(tracks: DataFrame) -> DataFrame:
    """First artist name seen per non-empty artist id among the day's Deezer tracks."""
    first = first_non_empty_per_key(
        tracks.select("run_date", *ARRIVAL, "primary_artist_id", "primary_artist_name"),
        "primary_artist_id", ARRIVAL, partition=["run_date"])
    return first.filter(F.col("primary_artist_name") != "").select(
        "run_date", *ARRIVAL,
        *_typed(ARTIST_FIELDS, {
            "artist_id": F.col("primary_artist_id"),
            "artist_name": F.col("primary_artist_name"),
            "genres": F.array(), "popularity": F.lit(0), "followers": F.lit(0),
            "source": F.lit("deezer"),
        }))


# ---- Spotify -------------------------------------------------------------------------

SPOTIFY_REQUIRED = ["$.id", "$.name", "$.artists", "$.album", "$.duration_ms", "$.popularity"]


def spotify_valid(items: DataFrame) -> DataFrame:
    v = F.col("item")
    cond = None
    for path in SPOTIFY_REQUIRED:
        c = V.truthy(V.get(v, path))
        cond = c if cond is None else cond & c
    return items_of(items, "spotify", ["search", "playlist"]).filter(cond)


def spotify_tracks(items: DataFrame) -> DataFrame:
    """Spotify search and playlist items with truthy required fields, first per id and day."""
    v = F.col("item")
    artists = V.array(v, "$.artists")
    values = {
        "track_id": V.text(v, "$.id"),
        "track_name": V.text(v, "$.name"),
        "duration_ms": V.get(v, "$.duration_ms", "bigint"),
        "explicit": F.coalesce(V.get(v, "$.explicit", "boolean"), F.lit(False)),
        "popularity": V.get(v, "$.popularity", "bigint"),
        "track_number": V.get(v, "$.track_number", "bigint"),
        "preview_url": V.text(v, "$.preview_url"),
        "album_id": V.text(v, "$.album.id"),
        "album_name": V.text(v, "$.album.name"),
        "album_type": V.text(v, "$.album.album_type"),
        "release_date": V.text(v, "$.album.release_date"),
        "primary_artist_id": V.text(v, "$.artists[0].id"),
        "primary_artist_name": V.text(v, "$.artists[0].name"),
        "all_artist_ids": F.transform(artists, lambda a: V.text(a, "$.id")),
        "source": F.lit("spotify"),
    }
    rows = spotify_valid(items).select("run_date", *ARRIVAL, *_typed(TRACK_FIELDS, values))
    return first_per_key(rows, ["run_date", "track_id"], ARRIVAL)


def spotify_artist_ids(tracks: DataFrame) -> DataFrame:
    """Distinct primary and featured artist ids per run day."""
    ids = F.array_union(F.array(F.col("primary_artist_id")),
                        F.coalesce(F.col("all_artist_ids"), F.array().cast("array<string>")))
    return (tracks.select("run_date", F.explode(ids).alias("artist_id"))
            .filter(F.col("artist_id").isNotNull() & (F.col("artist_id") != ""))
            .distinct())


def spotify_artists(items: DataFrame, artist_ids: DataFrame) -> DataFrame:
    """Spotify artist lookups for the ids the day's tracks mention, first per id."""
    v = F.col("item")
    wanted = artist_ids.select("run_date", F.col("artist_id").alias("_id"))
    rows = (items_of(items, "spotify", ["artists"])
            .withColumn("_id", V.text(v, "$.id"))
            .join(wanted, ["run_date", "_id"], "left_semi"))
    values = {
        "artist_id": F.col("_id"),
        "artist_name": V.text(v, "$.name"),
        "genres": F.coalesce(V.get(v, "$.genres", "array<string>"),
                             F.array().cast("array<string>")),
        "popularity": V.get(v, "$.popularity", "bigint"),
        "followers": F.coalesce(V.get(v, "$.followers.total", "bigint"), F.lit(0)),
        "image_url": V.text(v, "$.images[0].url"),
        "source": F.lit("spotify"),
    }
    typed = rows.select("run_date", *ARRIVAL, *_typed(ARTIST_FIELDS, values))
    return first_per_key(typed, ["run_date", "artist_id"], ARRIVAL)


def spotify_features(items: DataFrame, tracks: DataFrame) -> DataFrame:
    """Spotify audio-feature lookups for the day's Spotify track ids, first per id."""
    v = F.col("item")
    wanted = tracks.select("run_date", F.col("track_id").alias("_id"))
    rows = (items_of(items, "spotify", ["audio_features"])
            .withColumn("_id", V.text(v, "$.id"))
            .join(wanted, ["run_date", "_id"], "left_semi"))
    values = {name: V.get(v, f"$.{name}", kind) for name, kind in AUDIO_FIELDS}
    values.update({"track_id": F.col("_id"), "source": F.lit("spotify")})
    typed = rows.select("run_date", *ARRIVAL, *_typed(FEATURE_FIELDS, values))
    return first_per_key(typed, ["run_date", "track_id"], ARRIVAL)


def placeholder_features(tracks: DataFrame) -> DataFrame:
    """One all-NULL audio-feature record per Last.fm or Deezer track."""
    deezer = F.col("source") == "deezer"
    values = {
        "track_id": F.col("track_id"),
        "duration_ms": F.col("duration_ms"),
        "source": F.col("source"),
        "explicit": F.when(deezer, F.col("explicit")),
        "rank": F.when(deezer, F.col("popularity")),
    }
    return tracks.select("run_date", *ARRIVAL, *_typed(FEATURE_FIELDS, values))


def check_min_rows(responses: DataFrame, tracks: DataFrame, minimum: int = 50) -> DataFrame:
    """Per run day with Deezer responses: unique normalised Deezer tracks and pass/fail."""
    days = (responses.filter(provider_name("provider") == "deezer")
            .select("run_date").distinct())
    counts = tracks.groupBy("run_date").agg(F.count(F.lit(1)).alias("unique_tracks"))
    return (days.join(counts, "run_date", "left")
            .select("run_date", F.coalesce(F.col("unique_tracks"), F.lit(0)).cast("long")
                    .alias("unique_tracks"))
            .withColumn("passed", F.col("unique_tracks") >= minimum))


def deezer_feed_overlap(items: DataFrame) -> DataFrame:
    """Per day and Deezer feed: valid items, distinct ids, ids kept, ids lost to earlier feeds."""
    valid = deezer_track_rows(deezer_valid(items)).select("run_date", "endpoint", "track_id")
    per_feed = valid.groupBy("run_date", "endpoint").agg(
        F.count(F.lit(1)).alias("items"), F.countDistinct("track_id").alias("unique_tracks"))
    firsts = first_per_key(deezer_track_rows(deezer_valid(items)),
                           ["run_date", "track_id"], ARRIVAL).select(
        "run_date", "track_id", F.col("endpoint").alias("first_endpoint"))
    ids = valid.select("run_date", "endpoint", "track_id").distinct().join(
        firsts, ["run_date", "track_id"])
    kept = ids.groupBy("run_date", "endpoint").agg(
        F.count_if(F.col("endpoint") == F.col("first_endpoint")).alias("kept"),
        F.count_if(F.col("endpoint") != F.col("first_endpoint")).alias("shadowed"))
    return per_feed.join(kept, ["run_date", "endpoint"], "left").select(
        "run_date", "endpoint", "items", "unique_tracks",
        F.coalesce(F.col("kept"), F.lit(0)).alias("kept"),
        F.coalesce(F.col("shadowed"), F.lit(0)).alias("shadowed"))


class ProviderRecords:
    """Every provider's normalised relations over one set of unwrapped items."""

    def __init__(self, items: DataFrame):
        self.items = items
        self.lastfm_tracks = lastfm_tracks(items)
        self.lastfm_artists = lastfm_artists(items, self.lastfm_tracks)
        self.deezer_tracks = deezer_tracks(items)
        self.deezer_artists = deezer_artists(self.deezer_tracks)
        self.spotify_tracks = spotify_tracks(items)
        self.spotify_artist_ids = spotify_artist_ids(self.spotify_tracks)
        self.spotify_artists = spotify_artists(items, self.spotify_artist_ids)
        self.spotify_features = spotify_features(items, self.spotify_tracks)
        self.placeholder_features = placeholder_features(
            self.lastfm_tracks.unionByName(self.deezer_tracks, allowMissingColumns=True))

    def by_provider(self) -> list[tuple[str, str, DataFrame]]:
        """(provider, entity, records) for the three entities of each provider."""
        placeholders = self.placeholder_features
        return [
            ("lastfm", "tracks", self.lastfm_tracks),
            ("lastfm", "artists", self.lastfm_artists.drop("from_chart")),
            ("lastfm", "audio_features", placeholders.filter(F.col("source") == "lastfm")),
            ("deezer", "tracks", self.deezer_tracks),
            ("deezer", "artists", self.deezer_artists),
            ("deezer", "audio_features", placeholders.filter(F.col("source") == "deezer")),
            ("spotify", "tracks", self.spotify_tracks),
            ("spotify", "artists", self.spotify_artists),
            ("spotify", "audio_features", self.spotify_features),
        ]


def _count(df: DataFrame, provider: str, entity: str, name: str) -> DataFrame:
    return (df.groupBy("run_date").agg(F.count(F.lit(1)).alias(name))
            .select("run_date", F.lit(provider).alias("provider"), F.lit(entity).alias("entity"),
                    name))


def ingest_funnel(records: ProviderRecords) -> DataFrame:
    """Per run day, provider and entity: items received, items valid, unique records kept."""
    items = records.items
    entity = None
    for provider, endpoint, name in ENTITY_OF:
        entity = (F.when(_matches(provider, endpoint), F.lit(name)) if entity is None
                  else entity.when(_matches(provider, endpoint), F.lit(name)))
    raw = (items.withColumn("entity", entity).filter(F.col("entity").isNotNull())
           .groupBy("run_date", "provider", "entity").agg(F.count(F.lit(1)).alias("raw_items")))
    v = F.col("item")
    lf_tracks = items_of(items, "lastfm", ["chart.gettoptracks"]).filter(
        X.fallback_id(V.text(v, "$.mbid"), V.text(v, "$.artist.name"), V.text(v, "$.name")) != "")
    lf_artists = items_of(items, "lastfm", ["chart.gettopartists"]).filter(
        X.fallback_id(V.text(v, "$.mbid"), V.text(v, "$.name")) != "")
    sp_artists = (items_of(items, "spotify", ["artists"]).withColumn("_id", V.text(v, "$.id"))
                  .join(records.spotify_artist_ids.select("run_date", F.col("artist_id").alias("_id")),
                        ["run_date", "_id"], "left_semi"))
    sp_features = (items_of(items, "spotify", ["audio_features"]).withColumn("_id", V.text(v, "$.id"))
                   .join(records.spotify_tracks.select("run_date", F.col("track_id").alias("_id")),
                         ["run_date", "_id"], "left_semi"))
    valid_parts = [
        _count(lf_tracks, "lastfm", "tracks", "valid_items"),
        _count(lf_artists, "lastfm", "artists", "valid_items"),
        _count(deezer_valid(items), "deezer", "tracks", "valid_items"),
        _count(spotify_valid(items), "spotify", "tracks", "valid_items"),
        _count(sp_artists, "spotify", "artists", "valid_items"),
        _count(sp_features, "spotify", "audio_features", "valid_items"),
    ]
    unique_parts = [
        _count(records.lastfm_tracks, "lastfm", "tracks", "unique_records"),
        _count(records.lastfm_artists.filter("from_chart"), "lastfm", "artists", "unique_records"),
        _count(records.deezer_tracks, "deezer", "tracks", "unique_records"),
        _count(records.spotify_tracks, "spotify", "tracks", "unique_records"),
        _count(records.spotify_artists, "spotify", "artists", "unique_records"),
        _count(records.spotify_features, "spotify", "audio_features", "unique_records"),
    ]
    keys = ["run_date", "provider", "entity"]
    valid = valid_parts[0]
    for p in valid_parts[1:]:
        valid = valid.unionByName(p)
    unique = unique_parts[0]
    for p in unique_parts[1:]:
        unique = unique.unionByName(p)
    return (raw.join(valid, keys, "left").join(unique, keys, "left")
            .select(*keys, "raw_items",
                    F.coalesce(F.col("valid_items"), F.lit(0)).cast("long").alias("valid_items"),
                    F.coalesce(F.col("unique_records"), F.lit(0)).cast("long")
                    .alias("unique_records")))


def repeated_fetches(responses: DataFrame) -> DataFrame:
    """Requests fetched more than once, with failed attempts and the latest attempt's outcome."""
    c = classify(responses)
    request = ["provider", "endpoint", "feed_rank", "page", "run_date"]
    latest = F.max_by(F.struct(F.col("status").alias("status"),
                               (F.col("response_class") != "error").alias("ok")),
                      F.struct("fetched_at", "response_id"))
    return (c.groupBy(*request)
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.count_if(F.col("response_class") == "error").alias("error_attempts"),
                 latest.alias("last"))
            .filter(F.col("attempts") > 1)
            .select(*request, "attempts", "error_attempts",
                    F.col("last.status").alias("last_status"), F.col("last.ok").alias("last_ok")))
