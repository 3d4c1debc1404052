"""Deployment-specific configuration."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Settings:
    """Parameters shared by the jobs. The defaults describe an example deployment.

    Attributes:
        site: the site whose work orders are included in the feed.
        kind_priority: order of precedence for the kind stored when a facility matches several.
        view_cleaner: how the view cleans descriptions: "tags_first", "escaped" or "thorough".
        city: sent with every inspection.
        account_sid: the receiver's account that owns the projects.
        pacp_spec_sid, lacp_spec_sid, macp_spec_sid: the receiver's specification for each kind.
        project_notes: sent with every project.
        run_time: ISO offset date-time used as a fallback for planned dates that cannot be parsed.
        due_statuses: staging statuses that the sender polls.
        time_zone: the time zone in which the customer portal expects timestamps.
        pending_statuses: call statuses of changes still to be sent; "" matches null and blank values.
        quarantine_files: whether incremental history loads quarantine corrupt files instead of failing.
        outbox_compression: compression codec for the senders' JSON Lines output; "none" disables compression.
    """

    site: int = 58
    kind_priority: tuple[str, ...] = ("MACP", "LACP", "PACP")
    view_cleaner: str = "tags_first"
    city: str = "Exampleton"
    account_sid: str = "account-1"
    pacp_spec_sid: str = "pacp-1"
    lacp_spec_sid: str = "lacp-1"
    macp_spec_sid: str = "macp-1"
    project_notes: str = "Created by API test script"
    run_time: str = "2026-01-01T00:00:00Z"
    due_statuses: tuple[str, ...] = ("NEW", "UPDATED")
    time_zone: str = "America/Denver"
    pending_statuses: tuple[str, ...] = ("",)
    quarantine_files: bool = False
    outbox_compression: str = "gzip"


DEFAULTS = Settings()
