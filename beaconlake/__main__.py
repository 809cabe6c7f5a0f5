from beaconlake.cli import main

main()
