"""DataFrame operators of the ad-log workload."""
