"""Plans that compose operators into runnable jobs: mart builds, views, incremental loads."""
