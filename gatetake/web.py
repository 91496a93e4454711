"""HTTP client helpers. All of the library's HTTP requests go through this module."""

from collections.abc import Callable
from dataclasses import dataclass
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import Request, urlopen

TIMEOUT_SECONDS = 60


@dataclass(frozen=True)
class Response:
    """The result of an HTTP request. If no response was received, `status` is None and `error` gives the reason."""

    status: int | None = None
    content_type: str | None = None
    body: bytes | None = None
    error: str | None = None


Send = Callable[[Request], Response]


def build_request(
    url: str, token: str | None = None, json_body: bytes | None = None
) -> Request:
    """Build a GET request, or a POST if a body is given. The bearer token is not forwarded on redirects."""
    request = Request(
        url, json_body, {"Content-Type": "application/json"} if json_body else {}
    )
    if token:
        request.add_unredirected_header("Authorization", f"Bearer {token.strip()}")
    return request


def send(request: Request) -> Response:
    """Send a request. Errors are returned rather than raised, so that one endpoint cannot fail a job."""
    try:
        with urlopen(request, timeout=TIMEOUT_SECONDS) as response:
            return Response(
                response.status, response.headers.get("Content-Type"), response.read()
            )
    except HTTPError as exc:
        return Response(exc.code, error=f"HTTP {exc.code}")
    except (OSError, HTTPException) as exc:
        return Response(error=repr(exc))
    except ValueError:
        # Omit the exception message because it could leak the token.
        return Response(error="invalid URL or header")
