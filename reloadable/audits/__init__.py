"""Read-only audits that detect the effects of reruns, late-arriving data and bad deliveries."""
