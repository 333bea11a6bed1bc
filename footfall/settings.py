"""Configuration for the site whose logs the jobs process."""

from dataclasses import dataclass

# Region label for IP addresses that cannot be geolocated (Chinese for "unknown").
UNKNOWN_REGION = "未知"

# Site sections whose pages belong to a content item with a numeric ID.
CONTENT_TYPES = ("video", "code", "learn", "article")


@dataclass(frozen=True)
class Site:
    """Settings for the site being analyzed.

    Attributes:
        prefix: Scheme, host and trailing slash shared by content URLs.
        time_zone: Time zone for local times and dates, as an offset (``+08:00``) or a name
            (``Europe/Paris``). The Spark session time zone is never used.
        domain: This domain and its subdomains count as the site's own hosts.
        blocked_ips: IP addresses excluded from batch processing, such as health checkers.
    """

    prefix: str = "http://www.example.com/"
    time_zone: str = "+08:00"
    domain: str = "example.com"
    blocked_ips: tuple[str, ...] = ("10.100.0.1",)


DEFAULT_SITE = Site()
