"""channelhouse: a Spark-native warehouse and report engine for video-channel data.

Saved API responses about channels, uploads playlists, videos and comments are
validated and flattened into five warehouse tables; reports and analytics run
over those tables as lazy DataFrame plans.  Importing the package does no I/O.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
