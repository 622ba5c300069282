"""Exception types that callers and schedulers can handle separately."""


class BriefsmithError(Exception):
    """Base class for errors raised by this package."""


class NoInputError(BriefsmithError):
    """Raised when a job finds no loadable input."""


class BadLinesError(BriefsmithError):
    """Raised when a strict read encounters lines that are not JSON objects."""


class CatalogError(BriefsmithError):
    """Raised when the catalog's templates and phrases cannot produce a complete example."""


class TooManyRowsError(BriefsmithError):
    """Raised when a small table of settings or directory names far exceeds its expected size."""
