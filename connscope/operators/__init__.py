"""DataFrame -> DataFrame operators over canonical handshake frames."""
