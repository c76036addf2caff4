"""Column names shared across the library."""

USER = "user_id"
RECORDING = "recording_msid"
CANONICAL = "recording_mbid"
TRACK = "track_string_id"
TRACK_ID = "track_id"
PLAYED_AT = "played_at"
PLAYED_ON = "played_on"
LISTENS = "listens"
LISTENERS = "listeners"
DECAYED = "decayed"
MODEL = "model_name"
RANK = "rank"
SCORE = "score"
FEATURES = "features"
SIMILAR_TRACK = "similar_track"
SIMILARITY = "similarity"

# A user's recommendations as parallel arrays: tracks in rank order and their scores.
TRACKS = "tracks"
SCORES = "scores"

# Vector search: the query id and the number of results requested.
QUERY = "query"
WANTED = "wanted"
