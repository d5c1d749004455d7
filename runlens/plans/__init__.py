"""Physical plans: tree walks, plan-node rules, plan text and graph documents."""
