"""Jobs that process the decoded account, posting and stock snapshots of one large group."""
