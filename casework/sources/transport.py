"""HTTP transport for live sources. Any picklable ``Transport`` callable can be substituted."""

import logging
import threading
from collections.abc import Callable

# Takes a URL and a timeout in seconds; returns the HTTP status and the body, or raises.
Transport = Callable[[str, float], tuple[int, str]]

log = logging.getLogger(__name__)

_thread_local = threading.local()


def http_get(url: str, timeout: float) -> tuple[int, str]:
    """Send a GET request, reusing connections through a thread-local session."""
    if not hasattr(_thread_local, "session"):
        try:
            import requests
        except ImportError as error:
            raise ImportError(
                "live sources need 'requests' on the executors"
            ) from error
        _thread_local.session = requests.Session()
    response = _thread_local.session.get(url, timeout=timeout)
    return response.status_code, response.content.decode(errors="replace")


def call(
    transport: Transport, url: str, timeout: float
) -> tuple[int | None, str | None]:
    """Send one request. Return ``(None, None)`` on a timeout or any error but ``ImportError``."""
    try:
        return transport(url, timeout)
    except ImportError:
        raise
    except Exception as error:
        log.warning("no response from %s: %s", url, error)
        return None, None
