"""The two exam tracks and their mappings to subjects, subject groups and plan categories."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

PHYSICS = "physics"
HISTORY = "history"
TRACKS = (PHYSICS, HISTORY)

# The subject that identifies each track in plan categories and file names.
TRACK_SUBJECTS = {PHYSICS: "物理", HISTORY: "历史"}

# Maps each subject group accepted in a student request to its track.
GROUP_TRACKS = {"理": PHYSICS, "理科": PHYSICS, "文": HISTORY, "文科": HISTORY}


def resolve_track(group: str) -> str:
    """Return the track for a subject group job parameter. Raise ``ValueError`` if it is unknown."""
    if group not in GROUP_TRACKS:
        raise ValueError(
            f"unknown subject group {group!r}; use one of {', '.join(GROUP_TRACKS)}"
        )
    return GROUP_TRACKS[group]


def group_to_track(group: Column) -> Column:
    """Map a request's subject group to its track, or null if the group is unknown."""
    return coalesce(
        *[when(group == name, track) for name, track in GROUP_TRACKS.items()]
    )


def track_to_subject(track: Column) -> Column:
    """Map a track to its subject."""
    return coalesce(
        *[when(track == name, subject) for name, subject in TRACK_SUBJECTS.items()]
    )


def subject_to_track(subject: Column) -> Column:
    """Map a subject to its track, or null for any other value."""
    return coalesce(
        *[when(subject == name, track) for track, name in TRACK_SUBJECTS.items()]
    )


def category_to_tracks(category: Column) -> Column:
    """Map a plan category to an array of one or both tracks, or null if it matches neither."""
    has_physics, has_history = (
        category.contains(TRACK_SUBJECTS[track]) for track in TRACKS
    )
    return (
        when(has_physics & has_history, lit(list(TRACKS)))
        .when(has_physics, lit([PHYSICS]))
        .when(has_history, lit([HISTORY]))
    )
